WITH labels AS (
    SELECT user_id, day, raw.is_click AS old_label, coalesce(u.is_click, raw.is_click) AS new_label
    FROM raw LEFT JOIN last_reports u USING (id) WHERE dataset = 'train'
), active AS (
    SELECT DISTINCT user_id, day FROM labels WHERE day BETWEEN 3 AND 7
)
SELECT a.user_id, a.day,
    sum(old_label) / nullif(count(old_label), 0) AS old_rate,
    sum(new_label) / nullif(count(new_label), 0) AS new_rate
FROM active a JOIN labels l ON l.user_id = a.user_id AND l.day IN (a.day - 2, a.day - 1)
GROUP BY a.user_id, a.day
HAVING old_rate IS DISTINCT FROM new_rate
