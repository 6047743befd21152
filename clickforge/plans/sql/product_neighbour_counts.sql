WITH placed AS (
    SELECT product, lag(product) OVER in_order AS earlier, lead(product) OVER in_order AS later
    FROM raw WHERE user_id IS NOT NULL AND product IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY dataset = 'test', id)
), pairs AS (
    SELECT product, unnest([earlier, later]) AS neighbour FROM placed
)
SELECT product, neighbour, count(*) AS pair_count,
    count(*) / sum(count(*)) OVER (PARTITION BY product) AS ratio
FROM pairs WHERE neighbour IS NOT NULL
GROUP BY product, neighbour
