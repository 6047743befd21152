SELECT time_id,
    count(*) AS impressions,
    count(user_id) AS time_id_user_id_count,
    count(product) AS time_id_product_count,
    count(campaign_id) AS time_id_campaign_id_count,
    count(webpage_id) AS time_id_webpage_id_count
FROM feed WHERE time_id IS NOT NULL
GROUP BY time_id
