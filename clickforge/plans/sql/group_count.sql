SELECT dataset, id,
    CASE WHEN user_id IS NOT NULL
        THEN count(product) OVER (PARTITION BY user_id) END AS user_item_count,
    CASE WHEN user_id IS NOT NULL
        THEN count(product_category_id) OVER (PARTITION BY user_id) END AS user_category_count,
    CASE WHEN product IS NOT NULL
        THEN count(user_id) OVER (PARTITION BY product) END AS item_user_count
FROM raw
