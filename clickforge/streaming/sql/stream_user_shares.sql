WITH entries AS (
    SELECT user_id, 'product' AS feature, product AS feature_value FROM feed
    UNION ALL SELECT user_id, 'product_category_id', product_category_id FROM feed
    UNION ALL SELECT user_id, 'campaign_id', campaign_id FROM feed
    UNION ALL SELECT user_id, 'webpage_id', webpage_id FROM feed
), sizes AS (
    SELECT user_id, count(*) AS size FROM feed GROUP BY user_id
)
SELECT user_id, feature, feature_value, count(*) AS impressions, count(*) / any_value(size) AS ratio
FROM entries JOIN sizes USING (user_id)
WHERE feature_value IS NOT NULL
GROUP BY user_id, feature, feature_value
