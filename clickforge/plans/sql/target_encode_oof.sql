WITH dealt AS (
    SELECT clean.*, encoding_fold AS fold
    FROM clean LEFT JOIN (SELECT 'train' AS dataset, * FROM folded) USING (dataset, id)
)
SELECT dataset, id, fold,
    (SELECT avg(is_click) FROM dealt
        WHERE user_id = r.user_id
            AND fold IS DISTINCT FROM r.fold)
        AS user_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE user_id = r.user_id
            AND fold IS DISTINCT FROM r.fold)
        AS user_id_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE product = r.product
            AND fold IS DISTINCT FROM r.fold)
        AS product_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE product = r.product
            AND fold IS DISTINCT FROM r.fold)
        AS product_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE campaign_id = r.campaign_id
            AND fold IS DISTINCT FROM r.fold)
        AS campaign_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE campaign_id = r.campaign_id
            AND fold IS DISTINCT FROM r.fold)
        AS campaign_id_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE webpage_id = r.webpage_id
            AND fold IS DISTINCT FROM r.fold)
        AS webpage_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE webpage_id = r.webpage_id
            AND fold IS DISTINCT FROM r.fold)
        AS webpage_id_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE product_category_id = r.product_category_id
            AND fold IS DISTINCT FROM r.fold)
        AS product_category_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE product_category_id = r.product_category_id
            AND fold IS DISTINCT FROM r.fold)
        AS product_category_id_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE gender = r.gender
            AND fold IS DISTINCT FROM r.fold)
        AS gender_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE gender = r.gender
            AND fold IS DISTINCT FROM r.fold)
        AS gender_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE user_group_id = r.user_group_id
            AND fold IS DISTINCT FROM r.fold)
        AS user_group_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE user_group_id = r.user_group_id
            AND fold IS DISTINCT FROM r.fold)
        AS user_group_id_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE age_level = r.age_level
            AND fold IS DISTINCT FROM r.fold)
        AS age_level_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE age_level = r.age_level
            AND fold IS DISTINCT FROM r.fold)
        AS age_level_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE user_depth = r.user_depth
            AND fold IS DISTINCT FROM r.fold)
        AS user_depth_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE user_depth = r.user_depth
            AND fold IS DISTINCT FROM r.fold)
        AS user_depth_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE var_1 = r.var_1
            AND fold IS DISTINCT FROM r.fold)
        AS var_1_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE var_1 = r.var_1
            AND fold IS DISTINCT FROM r.fold)
        AS var_1_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE product_campaign_webpage_id = r.product_campaign_webpage_id
            AND fold IS DISTINCT FROM r.fold)
        AS product_campaign_webpage_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE product_campaign_webpage_id = r.product_campaign_webpage_id
            AND fold IS DISTINCT FROM r.fold)
        AS product_campaign_webpage_id_is_click_std,
    (SELECT avg(is_click) FROM dealt
        WHERE gender_age_depth_var = r.gender_age_depth_var
            AND fold IS DISTINCT FROM r.fold)
        AS gender_age_depth_var_is_click_mean,
    (SELECT stddev_samp(is_click) FROM dealt
        WHERE gender_age_depth_var = r.gender_age_depth_var
            AND fold IS DISTINCT FROM r.fold)
        AS gender_age_depth_var_is_click_std
FROM dealt r
