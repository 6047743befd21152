WITH periods AS (
    SELECT user_id, 'day' AS grain, day AS period_id FROM feed
    UNION ALL SELECT user_id, 'time_bin_7', time_bin_7 FROM feed
)
SELECT user_id, grain, period_id, count(*) AS impressions
FROM periods WHERE user_id IS NOT NULL AND period_id IS NOT NULL
GROUP BY ALL
