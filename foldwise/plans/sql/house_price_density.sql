WITH priced AS (
    SELECT neighborhood, ln(sale_price) AS y FROM house_sales
    WHERE isfinite(sale_price) AND sale_price > 0 AND neighborhood IS NOT NULL
), widths AS (
    SELECT neighborhood, count(*) AS n,
        0.9 * least(stddev_samp(y), nullif(quantile_cont(y, 0.75) - quantile_cont(y, 0.25), 0) / 1.34)
            * pow(count(*), -0.2) AS bandwidth
    FROM priced GROUP BY ALL HAVING min(y) < max(y)
), grid AS (
    SELECT i::INT AS point, low + i * (high - low) / 511 AS log_price
    FROM (SELECT min(y) AS low, max(y) AS high FROM priced), range(512) r(i)
)
SELECT neighborhood, point, log_price, n, bandwidth,
    avg(exp(-pow((y - log_price) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM priced JOIN widths USING (neighborhood), grid
GROUP BY ALL
