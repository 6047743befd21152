SELECT dataset, id, user_id, day,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE user_id = r.user_id AND day BETWEEN r.day - 2 AND r.day - 1
    ) END AS user_id_his_2_click_rate
FROM raw r
