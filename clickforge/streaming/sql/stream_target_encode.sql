SELECT id,
    (SELECT avg(is_click) FROM raw
        WHERE user_id = r.user_id) AS user_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM raw
        WHERE user_id = r.user_id) AS user_id_is_click_std,
    (SELECT avg(is_click) FROM raw
        WHERE product = r.product) AS product_is_click_mean,
    (SELECT stddev_samp(is_click) FROM raw
        WHERE product = r.product) AS product_is_click_std,
    (SELECT avg(is_click) FROM raw
        WHERE campaign_id = r.campaign_id) AS campaign_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM raw
        WHERE campaign_id = r.campaign_id) AS campaign_id_is_click_std,
    (SELECT avg(is_click) FROM raw
        WHERE webpage_id = r.webpage_id) AS webpage_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM raw
        WHERE webpage_id = r.webpage_id) AS webpage_id_is_click_std,
    (SELECT avg(is_click) FROM raw
        WHERE product_category_id = r.product_category_id) AS product_category_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM raw
        WHERE product_category_id = r.product_category_id) AS product_category_id_is_click_std,
    (SELECT avg(is_click) FROM raw
        WHERE product_campaign_webpage_id = r.product_campaign_webpage_id)
        AS product_campaign_webpage_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM raw
        WHERE product_campaign_webpage_id = r.product_campaign_webpage_id)
        AS product_campaign_webpage_id_is_click_std
FROM feed r
WHERE id NOT IN (SELECT id FROM train_impressions)
