SELECT id, date_text, user_id, product, campaign_id, webpage_id, product_category_id,
    user_group_id, gender, age_level, user_depth, var_1, is_click,
    day, hour, minute, time_id, time_bin_7
FROM feed
