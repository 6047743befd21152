SELECT dataset, id,
    CASE WHEN user_id IS NOT NULL AND shown_at IS NOT NULL
        THEN count(*) OVER user_id_past END AS user_id_past_count,
    CASE WHEN user_id IS NOT NULL AND shown_at IS NOT NULL
        THEN avg(is_click) OVER user_id_past END AS user_id_past_click_rate,
    CASE WHEN product IS NOT NULL AND shown_at IS NOT NULL
        THEN count(*) OVER product_past END AS product_past_count,
    CASE WHEN product IS NOT NULL AND shown_at IS NOT NULL
        THEN avg(is_click) OVER product_past END AS product_past_click_rate,
    CASE WHEN campaign_id IS NOT NULL AND shown_at IS NOT NULL
        THEN count(*) OVER campaign_id_past END AS campaign_id_past_count,
    CASE WHEN campaign_id IS NOT NULL AND shown_at IS NOT NULL
        THEN avg(is_click) OVER campaign_id_past END AS campaign_id_past_click_rate,
    CASE WHEN webpage_id IS NOT NULL AND shown_at IS NOT NULL
        THEN count(*) OVER webpage_id_past END AS webpage_id_past_count,
    CASE WHEN webpage_id IS NOT NULL AND shown_at IS NOT NULL
        THEN avg(is_click) OVER webpage_id_past END AS webpage_id_past_click_rate
FROM raw
WINDOW
    user_id_past AS (PARTITION BY user_id ORDER BY shown_at NULLS LAST
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    product_past AS (PARTITION BY product ORDER BY shown_at NULLS LAST
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    campaign_id_past AS (PARTITION BY campaign_id ORDER BY shown_at NULLS LAST
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    webpage_id_past AS (PARTITION BY webpage_id ORDER BY shown_at NULLS LAST
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
