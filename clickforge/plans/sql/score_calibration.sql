WITH scores AS (
    SELECT is_click, round((user_id_score + product_score) / 2, 9) AS score FROM baseline
), banded AS (
    SELECT *, (10 * (rank() OVER (ORDER BY score DESC) - 1) // count(*) OVER () + 1)::INT AS band
    FROM scores WHERE score IS NOT NULL
), bands AS (
    SELECT band, count(*) AS row_count, sum(is_click)::BIGINT AS clicks, avg(score) AS mean_score,
        avg(-ln(greatest(if(is_click = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM banded GROUP BY band
)
SELECT band, row_count, clicks, mean_score,
    clicks / row_count AS click_rate,
    click_rate * sum(row_count) OVER () / nullif(sum(clicks) OVER (), 0) AS lift,
    sum(clicks) OVER (ORDER BY band) / nullif(sum(clicks) OVER (), 0) AS captured,
    log_loss
FROM bands
