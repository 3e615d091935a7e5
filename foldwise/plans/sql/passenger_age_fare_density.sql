WITH used AS (
    SELECT sex, survived, age AS x, log10(fare) AS y FROM passengers
    WHERE sex IS NOT NULL AND survived IS NOT NULL AND isfinite(age) AND isfinite(fare) AND fare > 0
), widths AS (
    SELECT sex, survived,
        1.06 * least(stddev_samp(x), nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0) / 1.34)
            * pow(count(*), -0.2) AS wx,
        1.06 * least(stddev_samp(y), nullif(quantile_cont(y, 0.75) - quantile_cont(y, 0.25), 0) / 1.34)
            * pow(count(*), -0.2) AS wy
    FROM used GROUP BY ALL HAVING min(x) < max(x) AND min(y) < max(y)
), grid AS (
    SELECT i::INT AS age_point, j::INT AS fare_point, x0 + i * (x1 - x0) / 99 AS age,
        y0 + j * (y1 - y0) / 99 AS log_fare
    FROM (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM used), range(100) a(i), range(100) b(j)
)
SELECT sex, survived, grid.*,
    avg(exp(-(pow((x - age) / wx, 2) + pow((y - log_fare) / wy, 2)) / 2) / (2 * pi() * wx * wy)) AS density
FROM used JOIN widths USING (sex, survived), grid
GROUP BY ALL
