SELECT dataset, id,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE user_id = r.user_id AND day BETWEEN r.day - 1 AND r.day - 1
    ) END AS user_id_his_1_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE user_id = r.user_id AND day BETWEEN r.day - 2 AND r.day - 1
    ) END AS user_id_his_2_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE user_id = r.user_id AND day BETWEEN r.day - 3 AND r.day - 1
    ) END AS user_id_his_3_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE product = r.product AND day BETWEEN r.day - 1 AND r.day - 1
    ) END AS product_his_1_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE product = r.product AND day BETWEEN r.day - 2 AND r.day - 1
    ) END AS product_his_2_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE product = r.product AND day BETWEEN r.day - 3 AND r.day - 1
    ) END AS product_his_3_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE campaign_id = r.campaign_id AND day BETWEEN r.day - 1 AND r.day - 1
    ) END AS campaign_id_his_1_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE campaign_id = r.campaign_id AND day BETWEEN r.day - 2 AND r.day - 1
    ) END AS campaign_id_his_2_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE campaign_id = r.campaign_id AND day BETWEEN r.day - 3 AND r.day - 1
    ) END AS campaign_id_his_3_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE webpage_id = r.webpage_id AND day BETWEEN r.day - 1 AND r.day - 1
    ) END AS webpage_id_his_1_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE webpage_id = r.webpage_id AND day BETWEEN r.day - 2 AND r.day - 1
    ) END AS webpage_id_his_2_click_rate,
    CASE WHEN day NOT BETWEEN 3 AND 7 THEN 0 ELSE (
        SELECT avg(is_click) FROM raw
        WHERE webpage_id = r.webpage_id AND day BETWEEN r.day - 3 AND r.day - 1
    ) END AS webpage_id_his_3_click_rate
FROM raw r
