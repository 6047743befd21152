SELECT dataset, id, time_id,
    CASE WHEN time_id IS NOT NULL
        THEN count(user_id) OVER (PARTITION BY time_id) END AS time_id_user_id_count,
    CASE WHEN time_id IS NOT NULL
        THEN count(product) OVER (PARTITION BY time_id) END AS time_id_product_count,
    CASE WHEN time_id IS NOT NULL
        THEN count(campaign_id) OVER (PARTITION BY time_id) END AS time_id_campaign_id_count,
    CASE WHEN time_id IS NOT NULL
        THEN count(webpage_id) OVER (PARTITION BY time_id) END AS time_id_webpage_id_count
FROM raw
