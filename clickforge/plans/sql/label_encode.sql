SELECT dataset, id,
    dense_rank() OVER (ORDER BY c.product_campaign_id) - 1 AS product_campaign_id,
    dense_rank() OVER (ORDER BY c.product_webpage_id) - 1 AS product_webpage_id,
    dense_rank() OVER (ORDER BY c.campaign_id_webpage_id) - 1 AS campaign_id_webpage_id,
    dense_rank() OVER (ORDER BY c.gender_age_level) - 1 AS gender_age_level,
    dense_rank() OVER (ORDER BY c.gender_user_depth) - 1 AS gender_user_depth,
    dense_rank() OVER (ORDER BY c.age_level_user_depth) - 1 AS age_level_user_depth,
    dense_rank() OVER (ORDER BY c.product_gender) - 1 AS product_gender,
    dense_rank() OVER (ORDER BY c.product_age_level) - 1 AS product_age_level,
    dense_rank() OVER (ORDER BY c.product_user_depth) - 1 AS product_user_depth,
    dense_rank() OVER (ORDER BY c.campaign_id_gender) - 1 AS campaign_id_gender,
    dense_rank() OVER (ORDER BY c.campaign_id_age_level) - 1 AS campaign_id_age_level,
    dense_rank() OVER (ORDER BY c.campaign_id_user_depth) - 1 AS campaign_id_user_depth,
    dense_rank() OVER (ORDER BY c.webpage_id_gender) - 1 AS webpage_id_gender,
    dense_rank() OVER (ORDER BY c.webpage_id_age_level) - 1 AS webpage_id_age_level,
    dense_rank() OVER (ORDER BY c.webpage_id_user_depth) - 1 AS webpage_id_user_depth,
    dense_rank() OVER (ORDER BY c.depth_var) - 1 AS depth_var,
    dense_rank() OVER (ORDER BY c.age_var) - 1 AS age_var,
    dense_rank() OVER (ORDER BY c.gender_age_depth_var) - 1 AS gender_age_depth_var,
    dense_rank() OVER (ORDER BY c.product_campaign_webpage_id) - 1 AS product_campaign_webpage_id
FROM clean c
