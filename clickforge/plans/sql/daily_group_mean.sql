SELECT dataset, id,
    CASE WHEN day IS NOT NULL AND user_id IS NOT NULL
        THEN avg(user_depth) OVER (PARTITION BY day, user_id) END AS day_user_depth_user_id_mean,
    CASE WHEN day IS NOT NULL AND product IS NOT NULL
        THEN avg(user_depth) OVER (PARTITION BY day, product) END AS day_user_depth_product_mean,
    CASE WHEN day IS NOT NULL AND campaign_id IS NOT NULL
        THEN avg(user_depth) OVER (PARTITION BY day, campaign_id)
        END AS day_user_depth_campaign_id_mean,
    CASE WHEN day IS NOT NULL AND webpage_id IS NOT NULL
        THEN avg(user_depth) OVER (PARTITION BY day, webpage_id)
        END AS day_user_depth_webpage_id_mean,
    CASE WHEN day IS NOT NULL AND product_category_id IS NOT NULL
        THEN avg(user_depth) OVER (PARTITION BY day, product_category_id)
        END AS day_user_depth_product_category_id_mean,
    CASE WHEN day IS NOT NULL
        THEN avg(user_depth) OVER (PARTITION BY day, gender) END AS day_user_depth_gender_mean,
    CASE WHEN day IS NOT NULL
        THEN avg(user_depth) OVER (PARTITION BY day, user_group_id)
        END AS day_user_depth_user_group_id_mean
FROM clean
