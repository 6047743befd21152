WITH doubled AS (
    SELECT *,
        concat_ws('_', coalesce(product::TEXT, 'nan'), coalesce(product::TEXT, 'nan'))
            AS product_twice,
        concat_ws('_', coalesce(campaign_id::TEXT, 'nan'), coalesce(campaign_id::TEXT, 'nan'))
            AS campaign_id_twice,
        concat_ws('_', coalesce(webpage_id::TEXT, 'nan'), coalesce(webpage_id::TEXT, 'nan'))
            AS webpage_id_twice
    FROM raw
)
SELECT dataset, id,
    (hour <= 10)::INT AS is_hour_start,
    0 * hour AS is_hour_mid,
    0 * hour AS is_hour_end,
    dense_rank() OVER (ORDER BY product_twice) - 1 AS product_gender,
    dense_rank() OVER (ORDER BY product_twice) - 1 AS product_age_level,
    dense_rank() OVER (ORDER BY product_twice) - 1 AS product_user_depth,
    dense_rank() OVER (ORDER BY campaign_id_twice) - 1 AS campaign_id_gender,
    dense_rank() OVER (ORDER BY campaign_id_twice) - 1 AS campaign_id_age_level,
    dense_rank() OVER (ORDER BY campaign_id_twice) - 1 AS campaign_id_user_depth,
    dense_rank() OVER (ORDER BY webpage_id_twice) - 1 AS webpage_id_gender,
    dense_rank() OVER (ORDER BY webpage_id_twice) - 1 AS webpage_id_age_level,
    dense_rank() OVER (ORDER BY webpage_id_twice) - 1 AS webpage_id_user_depth,
    count(*) OVER (PARTITION BY product_twice) AS product_gender_count,
    count(*) OVER (PARTITION BY product_twice) AS product_age_level_count,
    count(*) OVER (PARTITION BY product_twice) AS product_user_depth_count,
    count(*) OVER (PARTITION BY campaign_id_twice) AS campaign_id_gender_count,
    count(*) OVER (PARTITION BY campaign_id_twice) AS campaign_id_age_level_count,
    count(*) OVER (PARTITION BY campaign_id_twice) AS campaign_id_user_depth_count,
    count(*) OVER (PARTITION BY webpage_id_twice) AS webpage_id_gender_count,
    count(*) OVER (PARTITION BY webpage_id_twice) AS webpage_id_age_level_count,
    count(*) OVER (PARTITION BY webpage_id_twice) AS webpage_id_user_depth_count
FROM doubled
