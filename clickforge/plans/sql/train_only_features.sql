WITH known AS (
    SELECT * FROM clean WHERE dataset = 'train'
)
SELECT id,
    (SELECT nullif(count(*), 0) FROM known WHERE user_id = t.user_id)
        AS user_id_count,
    (SELECT nullif(count(*), 0) FROM known WHERE product = t.product)
        AS product_count,
    (SELECT nullif(count(*), 0) FROM known WHERE campaign_id = t.campaign_id)
        AS campaign_id_count,
    (SELECT nullif(count(*), 0) FROM known WHERE webpage_id = t.webpage_id)
        AS webpage_id_count,
    (SELECT nullif(count(*), 0) FROM known WHERE product_category_id = t.product_category_id)
        AS product_category_id_count,
    (SELECT avg(user_depth) FROM known WHERE user_id = t.user_id)
        AS user_depth_by_user_id_mean,
    (SELECT stddev_samp(user_depth) FROM known WHERE user_id = t.user_id)
        AS user_depth_by_user_id_std,
    (SELECT avg(user_depth) FROM known WHERE product = t.product)
        AS user_depth_by_product_mean,
    (SELECT stddev_samp(user_depth) FROM known WHERE product = t.product)
        AS user_depth_by_product_std,
    (SELECT avg(user_depth) FROM known WHERE campaign_id = t.campaign_id)
        AS user_depth_by_campaign_id_mean,
    (SELECT stddev_samp(user_depth) FROM known WHERE campaign_id = t.campaign_id)
        AS user_depth_by_campaign_id_std,
    (SELECT avg(user_depth) FROM known WHERE webpage_id = t.webpage_id)
        AS user_depth_by_webpage_id_mean,
    (SELECT stddev_samp(user_depth) FROM known WHERE webpage_id = t.webpage_id)
        AS user_depth_by_webpage_id_std,
    (SELECT avg(user_depth) FROM known WHERE product_category_id = t.product_category_id)
        AS user_depth_by_product_category_id_mean,
    (SELECT stddev_samp(user_depth) FROM known WHERE product_category_id = t.product_category_id)
        AS user_depth_by_product_category_id_std,
    (SELECT avg((product IS NOT DISTINCT FROM t.product)::INT) FROM known
        WHERE user_id = t.user_id AND t.product IS NOT NULL) AS user_product_ratio
FROM test_impressions t
