WITH accepted AS MATERIALIZED (
    SELECT file_kind, fields, [try_cast(split_part(f, '.', 1) AS BIGINT) FOR f IN fields] AS number
    FROM judged_lines WHERE verdict = 'accepted' AND file_kind <> 'template'
), typed AS (
    SELECT file_kind AS dataset, number[1] AS id, fields[2] AS date_text, number[3] AS user_id,
        number[4] AS product, number[5] AS campaign_id, number[6] AS webpage_id,
        number[7] AS product_category_id, number[8]::INT AS user_group_id, fields[9] AS gender,
        number[10]::INT AS age_level, number[11]::INT AS user_depth, number[12]::INT AS var_1,
        number[13]::INT AS is_click
    FROM accepted
), keyed AS (
    SELECT dataset, id,
        row_number() OVER (PARTITION BY dataset, id ORDER BY date_text NULLS FIRST,
            user_id NULLS FIRST, product NULLS FIRST, campaign_id NULLS FIRST,
            webpage_id NULLS FIRST, product_category_id NULLS FIRST, user_group_id NULLS FIRST,
            gender NULLS FIRST, age_level NULLS FIRST, user_depth NULLS FIRST, var_1 NULLS FIRST,
            is_click NULLS FIRST) - 1 AS copy_number,
        * EXCLUDE (dataset, id)
    FROM typed
)
SELECT * REPLACE (
        CASE gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 ELSE -1 END AS gender,
        CASE WHEN user_group_id = 0 THEN 0
             WHEN user_group_id BETWEEN 1 AND 6 THEN 2 * user_group_id - 1
             WHEN user_group_id BETWEEN 7 AND 12 THEN 2 * (user_group_id - 6)
             ELSE -1 END AS user_group_id,
        coalesce(age_level, -1) AS age_level,
        coalesce(user_depth, -1) AS user_depth),
    if(is_click IS NULL, NULL, (row_number() OVER (
        PARTITION BY is_click ORDER BY md5('42:' || id || ':' || copy_number)) - 1) % 5)::INT
        AS encoding_fold,
    if(is_click IS NULL, NULL, (row_number() OVER (
        PARTITION BY is_click ORDER BY md5('2021:' || id || ':' || copy_number)) - 1) % 5)::INT
        AS model_fold
FROM keyed
