WITH binned AS (
    SELECT *,
        least(coalesce(floor(50 * (longitude - min(longitude) OVER ())
            / nullif(max(longitude) OVER () - min(longitude) OVER (), 0)), 0), 49)::INT AS x_bin,
        least(coalesce(floor(50 * (latitude - min(latitude) OVER ())
            / nullif(max(latitude) OVER () - min(latitude) OVER (), 0)), 0), 49)::INT AS y_bin
    FROM home_listings WHERE isfinite(longitude) AND isfinite(latitude)
)
SELECT x_bin, y_bin, count(*) AS n, avg(try_cast(regexp_extract(price_range, '[0-9]+') AS DOUBLE)) AS mean_price,
    avg(avg_school_rating) FILTER (isfinite(avg_school_rating)) AS mean_school_rating,
        avg(year_built) AS mean_year_built,
    avg(CASE WHEN isfinite(lot_size_sq_ft) AND lot_size_sq_ft > 0 THEN ln(lot_size_sq_ft) END) AS mean_log_lot
FROM binned
GROUP BY ALL
