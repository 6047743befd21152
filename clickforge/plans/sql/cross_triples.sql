WITH members AS (
    SELECT dataset, id, gender, age_level, user_depth,
        coalesce(product::TEXT, 'nan') AS product,
        coalesce(campaign_id::TEXT, 'nan') AS campaign_id,
        coalesce(webpage_id::TEXT, 'nan') AS webpage_id
    FROM clean
)
SELECT dataset, id,
    concat_ws('_', product, campaign_id, webpage_id) AS product_campaign_id_webpage_id,
    concat_ws('_', product, campaign_id, gender) AS product_campaign_id_gender,
    concat_ws('_', product, campaign_id, age_level) AS product_campaign_id_age_level,
    concat_ws('_', product, campaign_id, user_depth) AS product_campaign_id_user_depth,
    concat_ws('_', product, webpage_id, gender) AS product_webpage_id_gender,
    concat_ws('_', product, webpage_id, age_level) AS product_webpage_id_age_level,
    concat_ws('_', product, webpage_id, user_depth) AS product_webpage_id_user_depth,
    concat_ws('_', product, gender, age_level) AS product_gender_age_level,
    concat_ws('_', product, gender, user_depth) AS product_gender_user_depth,
    concat_ws('_', product, age_level, user_depth) AS product_age_level_user_depth,
    concat_ws('_', campaign_id, webpage_id, gender) AS campaign_id_webpage_id_gender,
    concat_ws('_', campaign_id, webpage_id, age_level) AS campaign_id_webpage_id_age_level,
    concat_ws('_', campaign_id, webpage_id, user_depth) AS campaign_id_webpage_id_user_depth,
    concat_ws('_', campaign_id, gender, age_level) AS campaign_id_gender_age_level,
    concat_ws('_', campaign_id, gender, user_depth) AS campaign_id_gender_user_depth,
    concat_ws('_', campaign_id, age_level, user_depth) AS campaign_id_age_level_user_depth,
    concat_ws('_', webpage_id, gender, age_level) AS webpage_id_gender_age_level,
    concat_ws('_', webpage_id, gender, user_depth) AS webpage_id_gender_user_depth,
    concat_ws('_', webpage_id, age_level, user_depth) AS webpage_id_age_level_user_depth,
    concat_ws('_', gender, age_level, user_depth) AS gender_age_level_user_depth
FROM members
