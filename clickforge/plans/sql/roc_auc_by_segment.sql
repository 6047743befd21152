WITH segments AS (
    SELECT is_click, product_score, 'user_id' AS segment, user_id AS segment_id FROM baseline
    UNION ALL SELECT is_click, product_score, 'campaign_id', campaign_id FROM baseline
    UNION ALL SELECT is_click, product_score, 'webpage_id', webpage_id FROM baseline
), ranked AS (
    SELECT segment, segment_id, is_click,
        rank() OVER (PARTITION BY segment, segment_id ORDER BY product_score)
            + (count(*) OVER (PARTITION BY segment, segment_id, product_score) - 1) / 2 AS mid_rank
    FROM segments WHERE segment_id IS NOT NULL
), aucs AS (
    SELECT segment, segment_id,
        count(*) FILTER (is_click = 1) AS positives,
        count(*) FILTER (is_click = 0) AS negatives,
        (sum(mid_rank * is_click) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY segment, segment_id
)
SELECT * FROM aucs
