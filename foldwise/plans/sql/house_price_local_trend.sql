WITH houses AS (
    SELECT ln(gr_liv_area) AS x, ln(sale_price) AS y FROM house_sales
    WHERE isfinite(sale_price) AND sale_price > 0 AND isfinite(gr_liv_area) AND gr_liv_area > 0
), pairs AS (
    SELECT i::INT AS point, low + i * (high - low) / 79 AS log_area, x - log_area AS d, y
    FROM houses, (SELECT min(x) AS low, max(x) AS high FROM houses), range(80) r(i)
), reaches AS (
    SELECT point, list(abs(d) ORDER BY abs(d))[floor(0.75 * count(*))::INT] AS h FROM pairs GROUP BY ALL
), sums AS (
    SELECT point, log_area, count(DISTINCT d) AS steps, sum(w) AS s0, sum(w * d) AS s1, sum(w * d ** 2) AS s2,
        sum(w * d ** 3) AS s3, sum(w * d ** 4) AS s4, sum(w * y) AS t0, sum(w * y * d) AS t1, sum(w * y * d * d) AS t2
    FROM (SELECT *, pow(1 - pow(abs(d) / h, 3), 3) AS w FROM pairs JOIN reaches USING (point) WHERE abs(d) < h)
    GROUP BY ALL
)
SELECT point, log_area, CASE WHEN steps >= 3 THEN
    (t0 * (s2 * s4 - s3 * s3) - t1 * (s1 * s4 - s2 * s3) + t2 * (s1 * s3 - s2 * s2))
    / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s2 * s3) + s2 * (s1 * s3 - s2 * s2)) END AS fitted_log_price
FROM sums
