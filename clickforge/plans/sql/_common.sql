WITH every_row AS NOT MATERIALIZED (
    SELECT 'train' AS dataset, * FROM train_impressions
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_impressions
    UNION ALL BY NAME SELECT DISTINCT 'feed' AS dataset, * EXCLUDE (logged_at) FROM impression_feed
), timed AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(date_text,
            '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN date_text END AS shown_at,
        shown_at[4:5]::INT AS "day",
        shown_at[7:8]::INT AS "hour",
        shown_at[10:11]::INT AS "minute",
        (day - 2) * 24 + hour AS time_id,
        [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 3, 4, 4, 5, 5, 5, 5, 6, 6, 6, 6, 6, 0][hour + 1]
            AS time_bin_7,
        concat_ws('_', coalesce(product::TEXT, 'nan'), coalesce(campaign_id::TEXT, 'nan'),
            coalesce(webpage_id::TEXT, 'nan')) AS product_campaign_webpage_id
    FROM every_row
), recoded AS NOT MATERIALIZED (
    SELECT * REPLACE (
        CASE gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 ELSE -1 END AS gender,
        CASE WHEN user_group_id = 0 THEN 0
             WHEN user_group_id BETWEEN 1 AND 6 THEN 2 * user_group_id - 1
             WHEN user_group_id BETWEEN 7 AND 12 THEN 2 * (user_group_id - 6)
             ELSE -1 END AS user_group_id,
        coalesce(age_level, -1) AS age_level,
        coalesce(user_depth, -1) AS user_depth)
    FROM timed
), raw AS (
    SELECT * FROM timed WHERE dataset <> 'feed'
), feed AS (
    SELECT * FROM recoded WHERE dataset = 'feed'
), clean AS (
    SELECT *,
        concat_ws('_', coalesce(product::TEXT, 'nan'), coalesce(campaign_id::TEXT, 'nan'))
            AS product_campaign_id,
        concat_ws('_', coalesce(product::TEXT, 'nan'), coalesce(webpage_id::TEXT, 'nan'))
            AS product_webpage_id,
        concat_ws('_', coalesce(campaign_id::TEXT, 'nan'), coalesce(webpage_id::TEXT, 'nan'))
            AS campaign_id_webpage_id,
        concat_ws('_', gender, age_level) AS gender_age_level,
        concat_ws('_', gender, user_depth) AS gender_user_depth,
        concat_ws('_', age_level, user_depth) AS age_level_user_depth,
        concat_ws('_', coalesce(product::TEXT, 'nan'), gender) AS product_gender,
        concat_ws('_', coalesce(product::TEXT, 'nan'), age_level) AS product_age_level,
        concat_ws('_', coalesce(product::TEXT, 'nan'), user_depth) AS product_user_depth,
        concat_ws('_', coalesce(campaign_id::TEXT, 'nan'), gender) AS campaign_id_gender,
        concat_ws('_', coalesce(campaign_id::TEXT, 'nan'), age_level) AS campaign_id_age_level,
        concat_ws('_', coalesce(campaign_id::TEXT, 'nan'), user_depth) AS campaign_id_user_depth,
        concat_ws('_', coalesce(webpage_id::TEXT, 'nan'), gender) AS webpage_id_gender,
        concat_ws('_', coalesce(webpage_id::TEXT, 'nan'), age_level) AS webpage_id_age_level,
        concat_ws('_', coalesce(webpage_id::TEXT, 'nan'), user_depth) AS webpage_id_user_depth,
        concat_ws('_', user_depth, coalesce(var_1::TEXT, 'nan')) AS depth_var,
        concat_ws('_', age_level, coalesce(var_1::TEXT, 'nan')) AS age_var,
        concat_ws('_', user_group_id, user_depth, coalesce(var_1::TEXT, 'nan'))
            AS gender_age_depth_var
    FROM recoded WHERE dataset <> 'feed'
), folded AS (
    SELECT *,
        ((row_number() OVER (PARTITION BY is_click ORDER BY md5('42:' || id), id) - 1) % 5)::INT
            AS encoding_fold,
        ((row_number() OVER (PARTITION BY is_click ORDER BY md5('2021:' || id), id) - 1) % 5)::INT
            AS fold
    FROM train_impressions WHERE is_click IS NOT NULL
), baseline AS (
    -- Each key's click rate over the other folds, or else the overall rate of those folds.
    SELECT *,
        (sum(is_click) OVER () - sum(is_click) OVER (PARTITION BY fold))
            / nullif(count(*) OVER () - count(*) OVER (PARTITION BY fold), 0) AS overall_score,
        coalesce(
            (sum(is_click) OVER (PARTITION BY user_id)
                - sum(is_click) OVER (PARTITION BY user_id, fold))
            / nullif(count(user_id) OVER (PARTITION BY user_id)
                - count(user_id) OVER (PARTITION BY user_id, fold), 0),
            overall_score) AS user_id_score,
        coalesce(
            (sum(is_click) OVER (PARTITION BY product)
                - sum(is_click) OVER (PARTITION BY product, fold))
            / nullif(count(product) OVER (PARTITION BY product)
                - count(product) OVER (PARTITION BY product, fold), 0),
            overall_score) AS product_score,
        coalesce(
            (sum(is_click) OVER (PARTITION BY campaign_id)
                - sum(is_click) OVER (PARTITION BY campaign_id, fold))
            / nullif(count(campaign_id) OVER (PARTITION BY campaign_id)
                - count(campaign_id) OVER (PARTITION BY campaign_id, fold), 0),
            overall_score) AS campaign_id_score,
        coalesce(
            (sum(is_click) OVER (PARTITION BY webpage_id)
                - sum(is_click) OVER (PARTITION BY webpage_id, fold))
            / nullif(count(webpage_id) OVER (PARTITION BY webpage_id)
                - count(webpage_id) OVER (PARTITION BY webpage_id, fold), 0),
            overall_score) AS webpage_id_score
    FROM folded
), last_reports AS (
    SELECT id, is_click FROM label_updates WHERE is_click IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, update_id DESC) = 1
), merged AS (
    SELECT r.* EXCLUDE (dataset) REPLACE (coalesce(u.is_click, r.is_click) AS is_click),
        CASE WHEN dataset = 'train' THEN 'kept'
             WHEN id IN (SELECT id FROM train_impressions) THEN 'replaced'
             ELSE 'inserted' END AS action,
        u.is_click IS NOT NULL AND u.is_click IS DISTINCT FROM r.is_click AS relabelled
    FROM every_row r LEFT JOIN last_reports u USING (id)
    WHERE dataset = 'feed' OR dataset = 'train' AND id NOT IN (SELECT id FROM impression_feed)
), split_lines AS (
    SELECT *,
        CASE file_kind WHEN 'template' THEN 'id,isClick'
            ELSE 'id,date,user_id,product,campaign_id,webpage_id,product_category_id,'
                || 'user_group_id,gender,age_level,user_depth,var_1'
                || if(file_kind = 'train', ',isClick', '') END AS header,
        string_split(header, ',') AS field_names,
        [nullif(nullif(f, ''), 'NaN') FOR f IN string_split(line_text, ',')] AS fields
    FROM csv_lines
), judged_lines AS (
    SELECT *,
        CASE WHEN line_text IN ('', header) THEN 'skipped'
            WHEN len(fields) <> len(field_names) THEN 'field_count'
            WHEN len([i FOR i IN range(1, len(fields) + 1)
                IF field_names[i] NOT IN ('date', 'gender') AND fields[i] IS NOT NULL AND (
                    NOT regexp_full_match(fields[i], '-?[0-9]+(\.0)?')
                    OR try_cast(split_part(fields[i], '.', 1) AS BIGINT) IS NULL
                    OR (i > 7 OR field_names[i] = 'isClick')
                        AND try_cast(split_part(fields[i], '.', 1) AS INT) IS NULL)]) > 0
                THEN 'bad_number'
            WHEN fields[1] IS NULL THEN 'missing_id'
            WHEN file_kind <> 'test' AND try_cast(fields[-1] AS INT) NOT IN (0, 1) THEN 'bad_label'
            ELSE 'accepted' END AS verdict
    FROM split_lines
)
