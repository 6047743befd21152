WITH vectors AS (
    SELECT vec_id AS product, embedding[1:5]::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding[1:5] IF isfinite(x)]) = 5
), seen AS (
    SELECT dataset, id, user_id, CASE WHEN user_id IS NOT NULL THEN vector END AS vector
    FROM raw LEFT JOIN vectors USING (product)
)
SELECT dataset, id,
    coalesce(avg(vector[1]) OVER (PARTITION BY user_id), 0) AS product_embed_0_mean,
    coalesce(avg(vector[2]) OVER (PARTITION BY user_id), 0) AS product_embed_1_mean,
    coalesce(avg(vector[3]) OVER (PARTITION BY user_id), 0) AS product_embed_2_mean,
    coalesce(avg(vector[4]) OVER (PARTITION BY user_id), 0) AS product_embed_3_mean,
    coalesce(avg(vector[5]) OVER (PARTITION BY user_id), 0) AS product_embed_4_mean,
    coalesce(max(vector[1]) OVER (PARTITION BY user_id), 0) AS product_embed_0_max,
    coalesce(max(vector[2]) OVER (PARTITION BY user_id), 0) AS product_embed_1_max,
    coalesce(max(vector[3]) OVER (PARTITION BY user_id), 0) AS product_embed_2_max,
    coalesce(max(vector[4]) OVER (PARTITION BY user_id), 0) AS product_embed_3_max,
    coalesce(max(vector[5]) OVER (PARTITION BY user_id), 0) AS product_embed_4_max
FROM seen
