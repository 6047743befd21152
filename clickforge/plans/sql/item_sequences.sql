WITH placed AS (
    SELECT user_id, product,
        row_number() OVER (PARTITION BY user_id ORDER BY dataset = 'test', id) - 1 AS position
    FROM raw WHERE user_id IS NOT NULL AND product IS NOT NULL
)
SELECT user_id, position // 1000 AS piece, list(product ORDER BY position) AS products
FROM placed GROUP BY user_id, piece
