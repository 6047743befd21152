WITH predictions AS (
    SELECT id, coalesce((SELECT avg(is_click) FROM train_impressions WHERE product = t.product),
        (SELECT avg(is_click) FROM train_impressions)) AS probability
    FROM test_impressions t
)
SELECT id, probability AS is_click FROM submit_template LEFT JOIN predictions USING (id)
