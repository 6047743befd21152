WITH active AS (
    SELECT DISTINCT user_id, day FROM feed WHERE user_id IS NOT NULL AND day BETWEEN 3 AND 7
)
SELECT a.user_id, a.day,
    count(is_click) AS history_rows,
    count(*) FILTER (is_click = 1) AS history_clicks,
    avg(is_click) AS user_id_his_2_click_rate
FROM active a LEFT JOIN feed f ON f.user_id = a.user_id AND f.day BETWEEN a.day - 2 AND a.day - 1
GROUP BY a.user_id, a.day
