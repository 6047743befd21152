SELECT id,
    (SELECT avg(is_click) FROM clean
        WHERE user_id = r.user_id) AS user_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE user_id = r.user_id) AS user_id_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE product = r.product) AS product_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE product = r.product) AS product_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE campaign_id = r.campaign_id) AS campaign_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE campaign_id = r.campaign_id) AS campaign_id_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE webpage_id = r.webpage_id) AS webpage_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE webpage_id = r.webpage_id) AS webpage_id_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE product_category_id = r.product_category_id) AS product_category_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE product_category_id = r.product_category_id) AS product_category_id_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE gender = r.gender) AS gender_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE gender = r.gender) AS gender_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE user_group_id = r.user_group_id) AS user_group_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE user_group_id = r.user_group_id) AS user_group_id_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE age_level = r.age_level) AS age_level_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE age_level = r.age_level) AS age_level_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE user_depth = r.user_depth) AS user_depth_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE user_depth = r.user_depth) AS user_depth_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE var_1 = r.var_1) AS var_1_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE var_1 = r.var_1) AS var_1_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE product_campaign_webpage_id = r.product_campaign_webpage_id)
        AS product_campaign_webpage_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE product_campaign_webpage_id = r.product_campaign_webpage_id)
        AS product_campaign_webpage_id_is_click_std,
    (SELECT avg(is_click) FROM clean
        WHERE gender_age_depth_var = r.gender_age_depth_var)
        AS gender_age_depth_var_is_click_mean,
    (SELECT stddev_samp(is_click) FROM clean
        WHERE gender_age_depth_var = r.gender_age_depth_var)
        AS gender_age_depth_var_is_click_std
FROM clean r
WHERE dataset = 'test'
