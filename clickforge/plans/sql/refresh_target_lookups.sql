WITH entries AS (
    SELECT is_click, 'user_id' AS key_name, user_id AS key_value FROM merged
    UNION ALL SELECT is_click, 'product', product FROM merged
    UNION ALL SELECT is_click, 'campaign_id', campaign_id FROM merged
    UNION ALL SELECT is_click, 'webpage_id', webpage_id FROM merged
    UNION ALL SELECT is_click, 'product_category_id', product_category_id FROM merged
)
SELECT key_name, key_value,
    count(*) AS row_count,
    count(is_click) AS labelled_rows,
    count(*) FILTER (is_click = 1) AS click_rows,
    avg(is_click) AS is_click_mean,
    stddev_samp(is_click) AS is_click_std
FROM entries WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
