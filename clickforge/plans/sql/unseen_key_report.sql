WITH entries AS (
    SELECT dataset, is_click, 'user_id' AS key_name, user_id::TEXT AS value FROM raw
    UNION ALL SELECT dataset, is_click, 'product', product::TEXT FROM raw
    UNION ALL SELECT dataset, is_click, 'campaign_id', campaign_id::TEXT FROM raw
    UNION ALL SELECT dataset, is_click, 'webpage_id', webpage_id::TEXT FROM raw
    UNION ALL SELECT dataset, is_click, 'product_category_id', product_category_id::TEXT FROM raw
    UNION ALL SELECT dataset, is_click, 'product_campaign_webpage_id',
        product_campaign_webpage_id::TEXT FROM raw
), supported AS (
    SELECT *, count(is_click) OVER (PARTITION BY key_name, value) AS support
    FROM entries QUALIFY dataset = 'test'
)
SELECT key_name,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(value) FILTER (support = 0) AS unseen_rows,
    count(value) FILTER (support = 1) AS single_rows,
    count(value) FILTER (support > 1) AS supported_rows,
    count(DISTINCT value) FILTER (support = 0) AS unseen_values
FROM supported GROUP BY key_name
