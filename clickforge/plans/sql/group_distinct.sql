SELECT dataset, id,
    CASE WHEN user_id IS NOT NULL
        THEN count(DISTINCT product) OVER (PARTITION BY user_id) END AS user_item_nunique,
    CASE WHEN user_id IS NOT NULL
        THEN count(DISTINCT product_category_id) OVER (PARTITION BY user_id)
        END AS user_category_nunique,
    CASE WHEN user_id IS NOT NULL
        THEN count(DISTINCT campaign_id) OVER (PARTITION BY user_id)
        END AS user_campaign_nunique,
    CASE WHEN user_id IS NOT NULL
        THEN count(DISTINCT webpage_id) OVER (PARTITION BY user_id) END AS user_webpage_nunique,
    CASE WHEN product IS NOT NULL
        THEN count(DISTINCT user_id) OVER (PARTITION BY product) END AS item_user_nunique,
    CASE WHEN product IS NOT NULL
        THEN count(DISTINCT campaign_id) OVER (PARTITION BY product)
        END AS product_campaign_nunique,
    CASE WHEN product IS NOT NULL
        THEN count(DISTINCT webpage_id) OVER (PARTITION BY product)
        END AS product_webpage_nunique,
    CASE WHEN campaign_id IS NOT NULL
        THEN count(DISTINCT product) OVER (PARTITION BY campaign_id)
        END AS campaign_product_nunique,
    CASE WHEN campaign_id IS NOT NULL
        THEN count(DISTINCT webpage_id) OVER (PARTITION BY campaign_id)
        END AS campaign_webpage_nunique
FROM raw
