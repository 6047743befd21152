SELECT dataset, id,
    nullif(count(user_id) OVER (PARTITION BY user_id), 0) AS user_id_count,
    nullif(count(product) OVER (PARTITION BY product), 0) AS product_count,
    nullif(count(campaign_id) OVER (PARTITION BY campaign_id), 0) AS campaign_id_count,
    nullif(count(webpage_id) OVER (PARTITION BY webpage_id), 0) AS webpage_id_count,
    nullif(count(product_category_id) OVER (PARTITION BY product_category_id), 0)
        AS product_category_id_count,
    nullif(count(gender) OVER (PARTITION BY gender), 0) AS gender_count,
    nullif(count(user_group_id) OVER (PARTITION BY user_group_id), 0) AS user_group_id_count,
    nullif(count(age_level) OVER (PARTITION BY age_level), 0) AS age_level_count,
    nullif(count(user_depth) OVER (PARTITION BY user_depth), 0) AS user_depth_count,
    nullif(count(var_1) OVER (PARTITION BY var_1), 0) AS var_1_count,
    nullif(count(day) OVER (PARTITION BY day), 0) AS day_count,
    nullif(count(hour) OVER (PARTITION BY hour), 0) AS hour_count,
    nullif(count(time_bin_7) OVER (PARTITION BY time_bin_7), 0) AS time_bin_7_count,
    count(*) OVER (PARTITION BY product_campaign_id) AS product_campaign_id_count,
    count(*) OVER (PARTITION BY product_webpage_id) AS product_webpage_id_count,
    count(*) OVER (PARTITION BY campaign_id_webpage_id) AS campaign_id_webpage_id_count,
    count(*) OVER (PARTITION BY gender_age_level) AS gender_age_level_count,
    count(*) OVER (PARTITION BY gender_user_depth) AS gender_user_depth_count,
    count(*) OVER (PARTITION BY age_level_user_depth) AS age_level_user_depth_count,
    count(*) OVER (PARTITION BY product_gender) AS product_gender_count,
    count(*) OVER (PARTITION BY product_age_level) AS product_age_level_count,
    count(*) OVER (PARTITION BY product_user_depth) AS product_user_depth_count,
    count(*) OVER (PARTITION BY campaign_id_gender) AS campaign_id_gender_count,
    count(*) OVER (PARTITION BY campaign_id_age_level) AS campaign_id_age_level_count,
    count(*) OVER (PARTITION BY campaign_id_user_depth) AS campaign_id_user_depth_count,
    count(*) OVER (PARTITION BY webpage_id_gender) AS webpage_id_gender_count,
    count(*) OVER (PARTITION BY webpage_id_age_level) AS webpage_id_age_level_count,
    count(*) OVER (PARTITION BY webpage_id_user_depth) AS webpage_id_user_depth_count,
    count(*) OVER (PARTITION BY depth_var) AS depth_var_count,
    count(*) OVER (PARTITION BY age_var) AS age_var_count,
    count(*) OVER (PARTITION BY gender_age_depth_var) AS gender_age_depth_var_count,
    count(*) OVER (PARTITION BY product_campaign_webpage_id) AS product_campaign_webpage_id_count
FROM clean
