WITH favourites AS (
    SELECT user_id, product AS top_product, count(*) AS views
    FROM clean WHERE product IS NOT NULL GROUP BY user_id, product
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY views DESC, product) = 1
)
SELECT user_id,
    count(*) AS user_id_count,
    count(is_click) AS labelled_rows,
    avg(is_click) AS user_id_is_click_mean,
    stddev_samp(is_click) AS user_id_is_click_std,
    avg(user_depth) AS user_depth_by_user_id_mean,
    stddev_samp(user_depth) AS user_depth_by_user_id_std,
    count(DISTINCT product) AS user_item_nunique,
    count(DISTINCT product_category_id) AS user_category_nunique,
    count(DISTINCT campaign_id) AS user_campaign_nunique,
    count(DISTINCT webpage_id) AS user_webpage_nunique,
    any_value(top_product) AS top_product,
    any_value(views) / count(*) AS top_product_ratio
FROM clean LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
