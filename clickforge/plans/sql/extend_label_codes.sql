WITH entries AS (
    SELECT dataset, 'product_campaign_webpage_id' AS cross_name,
        product_campaign_webpage_id AS cross_value FROM raw
    UNION ALL SELECT dataset, 'user_id_product',
        concat_ws('_', coalesce(user_id::TEXT, 'nan'), coalesce(product::TEXT, 'nan')) FROM raw
), dictionary AS (
    SELECT cross_name, cross_value, bool_and(dataset = 'test') AS is_new FROM entries GROUP BY ALL
)
SELECT cross_name, cross_value,
    row_number() OVER (PARTITION BY cross_name ORDER BY is_new, cross_value) - 1 AS code, is_new
FROM dictionary
