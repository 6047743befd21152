WITH tables AS (
    SELECT dataset || '_impressions' AS table_name, * FROM raw
), checks AS (
    SELECT table_name, 'bad_date' AS rule, shown_at IS NULL AS is_broken FROM tables
    UNION ALL SELECT table_name, 'wrong_day',
        if(dataset = 'train', shown_at[1:5] NOT BETWEEN '07-02' AND '07-06',
            shown_at[1:5] <> '07-07') FROM tables
    UNION ALL SELECT table_name, 'null_key',
        user_id IS NULL OR product IS NULL OR campaign_id IS NULL OR webpage_id IS NULL FROM tables
    UNION ALL SELECT table_name, 'unknown_gender', gender NOT IN ('Female', 'Male') FROM tables
    UNION ALL SELECT table_name, 'unknown_group', user_group_id NOT BETWEEN 0 AND 12 FROM tables
    UNION ALL SELECT table_name, 'repeated_content',
        id > min(id) OVER (PARTITION BY dataset, date_text, user_id, product, campaign_id,
            webpage_id, product_category_id, user_group_id, gender, age_level, user_depth, var_1,
            is_click) FROM tables
    UNION ALL SELECT 'train_impressions', 'no_label', is_click IS NULL FROM train_impressions
    UNION ALL SELECT 'test_impressions', 'id_in_train',
        id IN (SELECT id FROM train_impressions) FROM test_impressions
    UNION ALL SELECT 'test_impressions', 'not_in_template',
        id NOT IN (SELECT id FROM submit_template) FROM test_impressions
    UNION ALL SELECT 'submit_template', 'not_in_test',
        id NOT IN (SELECT id FROM test_impressions) FROM submit_template
)
SELECT table_name, rule, count(*) AS row_count, count(*) FILTER (is_broken) AS violations
FROM checks GROUP BY table_name, rule
