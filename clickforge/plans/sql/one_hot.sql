WITH entries AS (
    SELECT dataset, id, 0 AS place, product AS value FROM raw
    UNION ALL SELECT dataset, id, 1 AS place, product_category_id AS value FROM raw
    UNION ALL SELECT dataset, id, 2 AS place, campaign_id AS value FROM raw
    UNION ALL SELECT dataset, id, 3 AS place, webpage_id AS value FROM raw
), vocabulary AS (
    SELECT place, value, (row_number() OVER (ORDER BY place, value) - 1)::INT AS position
    FROM (SELECT DISTINCT place, value FROM entries WHERE value IS NOT NULL)
)
SELECT dataset, id,
    (SELECT count(*) FROM vocabulary)::INT AS width,
    coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS positions
FROM entries LEFT JOIN vocabulary USING (place, value)
GROUP BY dataset, id
