WITH scores AS (
    SELECT 'user_id' AS key_name, fold, is_click, user_id_score AS score FROM baseline
    UNION ALL SELECT 'product', fold, is_click, product_score FROM baseline
    UNION ALL SELECT 'campaign_id', fold, is_click, campaign_id_score FROM baseline
    UNION ALL SELECT 'webpage_id', fold, is_click, webpage_id_score FROM baseline
), ranked AS (
    SELECT key_name, fold, is_click,
        rank() OVER (PARTITION BY key_name, fold ORDER BY score)
            + (count(*) OVER (PARTITION BY key_name, fold, score) - 1) / 2 AS mid_rank
    FROM scores
), aucs AS (
    SELECT key_name, fold,
        count(*) FILTER (is_click = 1) AS positives,
        count(*) FILTER (is_click = 0) AS negatives,
        (sum(mid_rank * is_click) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY key_name, fold
)
SELECT key_name, count(auc)::INT AS folds,
    round_even(avg(round_even(auc, 5)), 5) AS mean_auc,
    round_even(stddev_pop(round_even(auc, 5)), 4) AS std_auc
FROM aucs GROUP BY key_name
