SELECT dataset, id,
    CASE WHEN user_id IS NOT NULL AND day IS NOT NULL
        THEN count(*) OVER (PARTITION BY user_id, day) END AS user_day_count,
    CASE WHEN user_id IS NOT NULL AND time_bin_7 IS NOT NULL
        THEN count(*) OVER (PARTITION BY user_id, time_bin_7) END AS user_time_bin_count
FROM raw
