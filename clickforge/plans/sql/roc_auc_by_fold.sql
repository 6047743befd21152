WITH ranked AS (
    SELECT fold, is_click,
        rank() OVER (PARTITION BY fold ORDER BY product_score)
            + (count(*) OVER (PARTITION BY fold, product_score) - 1) / 2 AS mid_rank
    FROM baseline
), aucs AS (
    SELECT fold,
        count(*) FILTER (is_click = 1) AS positives,
        count(*) FILTER (is_click = 0) AS negatives,
        (sum(mid_rank * is_click) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY fold
)
SELECT * REPLACE (round_even(auc, 5) AS auc) FROM aucs
