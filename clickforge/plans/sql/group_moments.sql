SELECT dataset, id,
    avg(user_depth) FILTER (user_id IS NOT NULL)
        OVER (PARTITION BY user_id) AS user_depth_by_user_id_mean,
    stddev_samp(user_depth) FILTER (user_id IS NOT NULL)
        OVER (PARTITION BY user_id) AS user_depth_by_user_id_std,
    avg(user_depth) FILTER (product IS NOT NULL)
        OVER (PARTITION BY product) AS user_depth_by_product_mean,
    stddev_samp(user_depth) FILTER (product IS NOT NULL)
        OVER (PARTITION BY product) AS user_depth_by_product_std,
    avg(user_depth) FILTER (campaign_id IS NOT NULL)
        OVER (PARTITION BY campaign_id) AS user_depth_by_campaign_id_mean,
    stddev_samp(user_depth) FILTER (campaign_id IS NOT NULL)
        OVER (PARTITION BY campaign_id) AS user_depth_by_campaign_id_std,
    avg(user_depth) FILTER (webpage_id IS NOT NULL)
        OVER (PARTITION BY webpage_id) AS user_depth_by_webpage_id_mean,
    stddev_samp(user_depth) FILTER (webpage_id IS NOT NULL)
        OVER (PARTITION BY webpage_id) AS user_depth_by_webpage_id_std,
    avg(user_depth) FILTER (product_category_id IS NOT NULL)
        OVER (PARTITION BY product_category_id) AS user_depth_by_product_category_id_mean,
    stddev_samp(user_depth) FILTER (product_category_id IS NOT NULL)
        OVER (PARTITION BY product_category_id) AS user_depth_by_product_category_id_std,
    avg(user_depth) OVER (PARTITION BY gender) AS user_depth_by_gender_mean,
    stddev_samp(user_depth) OVER (PARTITION BY gender) AS user_depth_by_gender_std,
    avg(user_depth) OVER (PARTITION BY user_group_id) AS user_depth_by_user_group_id_mean,
    stddev_samp(user_depth) OVER (PARTITION BY user_group_id) AS user_depth_by_user_group_id_std,
    avg(user_depth) OVER (PARTITION BY product_campaign_id)
        AS user_depth_by_product_campaign_id_mean,
    stddev_samp(user_depth) OVER (PARTITION BY product_campaign_id)
        AS user_depth_by_product_campaign_id_std,
    avg(user_depth) OVER (PARTITION BY product_webpage_id)
        AS user_depth_by_product_webpage_id_mean,
    stddev_samp(user_depth) OVER (PARTITION BY product_webpage_id)
        AS user_depth_by_product_webpage_id_std,
    avg(user_depth) OVER (PARTITION BY campaign_id_webpage_id)
        AS user_depth_by_campaign_id_webpage_id_mean,
    stddev_samp(user_depth) OVER (PARTITION BY campaign_id_webpage_id)
        AS user_depth_by_campaign_id_webpage_id_std,
    avg(user_depth) OVER (PARTITION BY gender_age_level) AS user_depth_by_gender_age_level_mean,
    stddev_samp(user_depth) OVER (PARTITION BY gender_age_level)
        AS user_depth_by_gender_age_level_std,
    avg(user_depth) OVER (PARTITION BY gender_user_depth) AS user_depth_by_gender_user_depth_mean,
    stddev_samp(user_depth) OVER (PARTITION BY gender_user_depth)
        AS user_depth_by_gender_user_depth_std,
    avg(user_depth) OVER (PARTITION BY age_level_user_depth)
        AS user_depth_by_age_level_user_depth_mean,
    stddev_samp(user_depth) OVER (PARTITION BY age_level_user_depth)
        AS user_depth_by_age_level_user_depth_std,
    avg(user_depth) OVER (PARTITION BY product_gender) AS user_depth_by_product_gender_mean,
    stddev_samp(user_depth) OVER (PARTITION BY product_gender)
        AS user_depth_by_product_gender_std,
    avg(user_depth) OVER (PARTITION BY product_age_level) AS user_depth_by_product_age_level_mean,
    stddev_samp(user_depth) OVER (PARTITION BY product_age_level)
        AS user_depth_by_product_age_level_std,
    avg(user_depth) OVER (PARTITION BY product_user_depth)
        AS user_depth_by_product_user_depth_mean,
    stddev_samp(user_depth) OVER (PARTITION BY product_user_depth)
        AS user_depth_by_product_user_depth_std,
    avg(user_depth) OVER (PARTITION BY campaign_id_gender)
        AS user_depth_by_campaign_id_gender_mean,
    stddev_samp(user_depth) OVER (PARTITION BY campaign_id_gender)
        AS user_depth_by_campaign_id_gender_std,
    avg(user_depth) OVER (PARTITION BY campaign_id_age_level)
        AS user_depth_by_campaign_id_age_level_mean,
    stddev_samp(user_depth) OVER (PARTITION BY campaign_id_age_level)
        AS user_depth_by_campaign_id_age_level_std,
    avg(user_depth) OVER (PARTITION BY campaign_id_user_depth)
        AS user_depth_by_campaign_id_user_depth_mean,
    stddev_samp(user_depth) OVER (PARTITION BY campaign_id_user_depth)
        AS user_depth_by_campaign_id_user_depth_std,
    avg(user_depth) OVER (PARTITION BY webpage_id_gender) AS user_depth_by_webpage_id_gender_mean,
    stddev_samp(user_depth) OVER (PARTITION BY webpage_id_gender)
        AS user_depth_by_webpage_id_gender_std,
    avg(user_depth) OVER (PARTITION BY webpage_id_age_level)
        AS user_depth_by_webpage_id_age_level_mean,
    stddev_samp(user_depth) OVER (PARTITION BY webpage_id_age_level)
        AS user_depth_by_webpage_id_age_level_std,
    avg(user_depth) OVER (PARTITION BY webpage_id_user_depth)
        AS user_depth_by_webpage_id_user_depth_mean,
    stddev_samp(user_depth) OVER (PARTITION BY webpage_id_user_depth)
        AS user_depth_by_webpage_id_user_depth_std,
    avg(user_depth) OVER (PARTITION BY depth_var) AS user_depth_by_depth_var_mean,
    stddev_samp(user_depth) OVER (PARTITION BY depth_var) AS user_depth_by_depth_var_std,
    avg(user_depth) OVER (PARTITION BY age_var) AS user_depth_by_age_var_mean,
    stddev_samp(user_depth) OVER (PARTITION BY age_var) AS user_depth_by_age_var_std,
    avg(user_depth) OVER (PARTITION BY gender_age_depth_var)
        AS user_depth_by_gender_age_depth_var_mean,
    stddev_samp(user_depth) OVER (PARTITION BY gender_age_depth_var)
        AS user_depth_by_gender_age_depth_var_std,
    avg(user_depth) OVER (PARTITION BY product_campaign_webpage_id)
        AS user_depth_by_product_campaign_webpage_id_mean,
    stddev_samp(user_depth) OVER (PARTITION BY product_campaign_webpage_id)
        AS user_depth_by_product_campaign_webpage_id_std,
    avg(user_group_id) FILTER (user_id IS NOT NULL)
        OVER (PARTITION BY user_id) AS user_group_id_by_user_id_mean,
    stddev_samp(user_group_id) FILTER (user_id IS NOT NULL)
        OVER (PARTITION BY user_id) AS user_group_id_by_user_id_std,
    avg(user_group_id) FILTER (product IS NOT NULL)
        OVER (PARTITION BY product) AS user_group_id_by_product_mean,
    stddev_samp(user_group_id) FILTER (product IS NOT NULL)
        OVER (PARTITION BY product) AS user_group_id_by_product_std,
    avg(user_group_id) FILTER (campaign_id IS NOT NULL)
        OVER (PARTITION BY campaign_id) AS user_group_id_by_campaign_id_mean,
    stddev_samp(user_group_id) FILTER (campaign_id IS NOT NULL)
        OVER (PARTITION BY campaign_id) AS user_group_id_by_campaign_id_std,
    avg(user_group_id) FILTER (webpage_id IS NOT NULL)
        OVER (PARTITION BY webpage_id) AS user_group_id_by_webpage_id_mean,
    stddev_samp(user_group_id) FILTER (webpage_id IS NOT NULL)
        OVER (PARTITION BY webpage_id) AS user_group_id_by_webpage_id_std,
    avg(user_group_id) FILTER (product_category_id IS NOT NULL)
        OVER (PARTITION BY product_category_id) AS user_group_id_by_product_category_id_mean,
    stddev_samp(user_group_id) FILTER (product_category_id IS NOT NULL)
        OVER (PARTITION BY product_category_id) AS user_group_id_by_product_category_id_std,
    avg(user_group_id) OVER (PARTITION BY gender) AS user_group_id_by_gender_mean,
    stddev_samp(user_group_id) OVER (PARTITION BY gender) AS user_group_id_by_gender_std,
    avg(user_group_id) OVER (PARTITION BY user_group_id) AS user_group_id_by_user_group_id_mean,
    stddev_samp(user_group_id) OVER (PARTITION BY user_group_id)
        AS user_group_id_by_user_group_id_std,
    avg(var_1) FILTER (user_id IS NOT NULL)
        OVER (PARTITION BY user_id) AS var_1_by_user_id_mean,
    stddev_samp(var_1) FILTER (user_id IS NOT NULL)
        OVER (PARTITION BY user_id) AS var_1_by_user_id_std,
    avg(var_1) FILTER (product IS NOT NULL)
        OVER (PARTITION BY product) AS var_1_by_product_mean,
    stddev_samp(var_1) FILTER (product IS NOT NULL)
        OVER (PARTITION BY product) AS var_1_by_product_std,
    avg(var_1) FILTER (campaign_id IS NOT NULL)
        OVER (PARTITION BY campaign_id) AS var_1_by_campaign_id_mean,
    stddev_samp(var_1) FILTER (campaign_id IS NOT NULL)
        OVER (PARTITION BY campaign_id) AS var_1_by_campaign_id_std,
    avg(var_1) FILTER (webpage_id IS NOT NULL)
        OVER (PARTITION BY webpage_id) AS var_1_by_webpage_id_mean,
    stddev_samp(var_1) FILTER (webpage_id IS NOT NULL)
        OVER (PARTITION BY webpage_id) AS var_1_by_webpage_id_std,
    avg(var_1) FILTER (product_category_id IS NOT NULL)
        OVER (PARTITION BY product_category_id) AS var_1_by_product_category_id_mean,
    stddev_samp(var_1) FILTER (product_category_id IS NOT NULL)
        OVER (PARTITION BY product_category_id) AS var_1_by_product_category_id_std,
    avg(var_1) OVER (PARTITION BY gender) AS var_1_by_gender_mean,
    stddev_samp(var_1) OVER (PARTITION BY gender) AS var_1_by_gender_std,
    avg(var_1) OVER (PARTITION BY user_group_id) AS var_1_by_user_group_id_mean,
    stddev_samp(var_1) OVER (PARTITION BY user_group_id) AS var_1_by_user_group_id_std
FROM clean
