SELECT dataset, id,
    product_campaign_id,
    product_webpage_id,
    campaign_id_webpage_id,
    gender_age_level,
    gender_user_depth,
    age_level_user_depth,
    product_gender,
    product_age_level,
    product_user_depth,
    campaign_id_gender,
    campaign_id_age_level,
    campaign_id_user_depth,
    webpage_id_gender,
    webpage_id_age_level,
    webpage_id_user_depth,
    depth_var,
    age_var,
    gender_age_depth_var,
    product_campaign_webpage_id
FROM clean
