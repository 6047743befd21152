WITH bounds AS (
    SELECT dataset, column_name, min(value) AS min_value, max(value) AS max_value
    FROM raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        id, user_id, product, campaign_id, webpage_id, product_category_id, user_group_id,
        age_level, user_depth, var_1, is_click))
    WHERE (dataset, column_name) <> ('test', 'is_click')
    GROUP BY dataset, column_name
)
SELECT *,
    CASE WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        WHEN min_value IS NULL
            AND column_name IN ('user_group_id', 'age_level', 'user_depth', 'var_1', 'is_click')
            THEN 'int'
        ELSE 'bigint' END AS narrow_type
FROM bounds
