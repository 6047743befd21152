WITH copies AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS held_out_fold FROM folded
)
SELECT id, held_out_fold, fold = held_out_fold AS is_validation,
    (SELECT avg(is_click) FROM folded
        WHERE user_id = r.user_id AND fold <> r.held_out_fold
            AND (r.fold = r.held_out_fold OR encoding_fold <> r.encoding_fold))
        AS user_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM folded
        WHERE user_id = r.user_id AND fold <> r.held_out_fold
            AND (r.fold = r.held_out_fold OR encoding_fold <> r.encoding_fold))
        AS user_id_is_click_std,
    (SELECT avg(is_click) FROM folded
        WHERE product = r.product AND fold <> r.held_out_fold
            AND (r.fold = r.held_out_fold OR encoding_fold <> r.encoding_fold))
        AS product_is_click_mean,
    (SELECT stddev_samp(is_click) FROM folded
        WHERE product = r.product AND fold <> r.held_out_fold
            AND (r.fold = r.held_out_fold OR encoding_fold <> r.encoding_fold))
        AS product_is_click_std,
    (SELECT avg(is_click) FROM folded
        WHERE campaign_id = r.campaign_id AND fold <> r.held_out_fold
            AND (r.fold = r.held_out_fold OR encoding_fold <> r.encoding_fold))
        AS campaign_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM folded
        WHERE campaign_id = r.campaign_id AND fold <> r.held_out_fold
            AND (r.fold = r.held_out_fold OR encoding_fold <> r.encoding_fold))
        AS campaign_id_is_click_std,
    (SELECT avg(is_click) FROM folded
        WHERE webpage_id = r.webpage_id AND fold <> r.held_out_fold
            AND (r.fold = r.held_out_fold OR encoding_fold <> r.encoding_fold))
        AS webpage_id_is_click_mean,
    (SELECT stddev_samp(is_click) FROM folded
        WHERE webpage_id = r.webpage_id AND fold <> r.held_out_fold
            AND (r.fold = r.held_out_fold OR encoding_fold <> r.encoding_fold))
        AS webpage_id_is_click_std
FROM copies r
