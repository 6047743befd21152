WITH history AS (
    SELECT user_id, product,
        count(is_click) AS user_id_product_is_click_count,
        coalesce(sum(is_click), 0)::BIGINT AS user_id_product_is_click_sum,
        avg(is_click) AS user_id_product_is_click_mean,
        min(user_depth) AS user_id_product_user_depth_min,
        max(user_depth) AS user_id_product_user_depth_max,
        stddev_samp(var_1) AS user_id_product_var_1_std,
        count(DISTINCT webpage_id) AS user_id_product_webpage_id_nunique
    FROM train_impressions GROUP BY user_id, product
)
SELECT id, history.* EXCLUDE (user_id, product)
FROM test_impressions LEFT JOIN history USING (user_id, product)
