WITH yields AS (
    SELECT entity, obs_year, replace(name, '_tonnes_per_hectare', '') AS crop, tonnes
    FROM crop_yields UNPIVOT (tonnes FOR name IN (COLUMNS('_tonnes_per_hectare$')))
    WHERE isfinite(tonnes)
), lines AS (
    SELECT entity, crop, count(*) AS n, avg(obs_year) AS mean_year, avg(tonnes) AS mean_yield,
        CASE WHEN min(tonnes) = max(tonnes) THEN 0 ELSE regr_slope(tonnes, obs_year) END AS slope
    FROM yields GROUP BY ALL HAVING n >= 3
), sums AS (
    SELECT entity, crop, n, slope, sum(pow(tonnes - mean_yield, 2)) AS tss,
        sum(pow(tonnes - mean_yield - slope * (obs_year - mean_year), 2)) AS residual,
        CASE WHEN residual > 1e-9 * sum(tonnes * tonnes) THEN residual END AS rss
    FROM yields JOIN lines USING (entity, crop) GROUP BY entity, crop, n, slope
)
SELECT entity, crop, n, slope, 1 - rss / tss AS r_squared, 1 - (1 - r_squared) * (n - 1) / (n - 2) AS adj_r_squared,
    sqrt(rss / (n - 2)) AS sigma, (tss - rss) / (sigma * sigma) AS f_statistic,
    -n / 2 * (ln(2 * pi() * rss / n) + 1) AS log_lik, 6 - 2 * log_lik AS aic, 3 * ln(n) - 2 * log_lik AS bic
FROM sums
