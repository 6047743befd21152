SELECT dataset, id, day, hour, minute, time_id,
    (minute <= 10)::INT AS is_hour_start,
    (minute BETWEEN 25 AND 35)::INT AS is_hour_mid,
    (minute >= 50)::INT AS is_hour_end,
    time_bin_7,
    1 + (hour >= 7)::INT + (hour >= 13)::INT + (hour >= 18)::INT AS time_bin_4
FROM raw
