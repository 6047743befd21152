WITH scored AS (
    SELECT id,
        coalesce((SELECT avg(is_click) FROM folded WHERE fold <> 0 AND user_id = t.user_id),
            (SELECT avg(is_click) FROM folded WHERE fold <> 0)) AS probability_0,
        coalesce((SELECT avg(is_click) FROM folded WHERE fold <> 1 AND user_id = t.user_id),
            (SELECT avg(is_click) FROM folded WHERE fold <> 1)) AS probability_1,
        coalesce((SELECT avg(is_click) FROM folded WHERE fold <> 2 AND user_id = t.user_id),
            (SELECT avg(is_click) FROM folded WHERE fold <> 2)) AS probability_2,
        coalesce((SELECT avg(is_click) FROM folded WHERE fold <> 3 AND user_id = t.user_id),
            (SELECT avg(is_click) FROM folded WHERE fold <> 3)) AS probability_3,
        coalesce((SELECT avg(is_click) FROM folded WHERE fold <> 4 AND user_id = t.user_id),
            (SELECT avg(is_click) FROM folded WHERE fold <> 4)) AS probability_4
    FROM test_impressions t
)
SELECT *,
    (probability_0 + probability_1 + probability_2 + probability_3 + probability_4) / 5
        AS probability
FROM scored
