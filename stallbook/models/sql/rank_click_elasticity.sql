WITH points AS (
    SELECT sku, rank, ln(rank) AS x, ln((clicks + 1) / (frequency + 1)) AS y
    FROM search_history
    WHERE isfinite(rank) AND rank > 0 AND frequency > 0 AND clicks >= 0
), lines AS (
    SELECT sku, count(*) AS observations, covar_pop(x, y) / var_pop(x) AS b, avg(y) - b * avg(x) AS a
    FROM points
    GROUP BY sku
    HAVING observations >= 10 AND count(DISTINCT rank) > 1
)
SELECT sku, observations, if(abs(b) <= 1e-9, 0, b) AS slope, if(abs(a) <= 1e-9, 0, a) AS intercept FROM lines
