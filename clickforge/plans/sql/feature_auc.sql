WITH counted AS (
    SELECT *,
        nullif(count(user_id) OVER (PARTITION BY user_id), 0) AS user_id_count,
        nullif(count(product) OVER (PARTITION BY product), 0) AS product_count,
        nullif(count(campaign_id) OVER (PARTITION BY campaign_id), 0) AS campaign_id_count,
        nullif(count(webpage_id) OVER (PARTITION BY webpage_id), 0) AS webpage_id_count
    FROM raw QUALIFY is_click IS NOT NULL
), scores AS (
    SELECT is_click, 'age_level' AS feature, age_level AS score FROM counted
    UNION ALL SELECT is_click, 'user_depth', user_depth FROM counted
    UNION ALL SELECT is_click, 'user_group_id', user_group_id FROM counted
    UNION ALL SELECT is_click, 'var_1', var_1 FROM counted
    UNION ALL SELECT is_click, 'user_id_count', user_id_count FROM counted
    UNION ALL SELECT is_click, 'product_count', product_count FROM counted
    UNION ALL SELECT is_click, 'campaign_id_count', campaign_id_count FROM counted
    UNION ALL SELECT is_click, 'webpage_id_count', webpage_id_count FROM counted
), gaps AS (
    SELECT feature, count(*) - count(score) AS null_rows FROM scores GROUP BY feature
), ranked AS (
    SELECT feature, is_click,
        rank() OVER (PARTITION BY feature ORDER BY score)
            + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
    FROM scores WHERE score IS NOT NULL
), aucs AS (
    SELECT feature,
        count(*) FILTER (is_click = 1) AS positives,
        count(*) FILTER (is_click = 0) AS negatives,
        (sum(mid_rank * is_click) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY feature
)
SELECT feature, null_rows,
    coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM gaps LEFT JOIN aucs USING (feature)
