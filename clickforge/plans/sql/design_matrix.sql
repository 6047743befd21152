SELECT dataset, id, if(is_click IS NULL, 'score', 'fit') AS use_for, is_click,
    [user_id, product, campaign_id, webpage_id, product_category_id, user_group_id, gender,
        age_level, user_depth, var_1, day, hour, minute, time_id]::DOUBLE[] AS features
FROM clean
