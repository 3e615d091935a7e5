WITH filled AS (
    SELECT id, CASE WHEN isfinite(arrival_delay_in_minutes) THEN arrival_delay_in_minutes END AS y,
        coalesce(CASE WHEN isfinite(departure_delay_in_minutes) THEN departure_delay_in_minutes END,
            median(departure_delay_in_minutes) FILTER (isfinite(departure_delay_in_minutes)) OVER ())::DOUBLE AS a,
        coalesce(CASE WHEN isfinite(flight_distance) THEN flight_distance END,
            median(flight_distance) FILTER (isfinite(flight_distance)) OVER ())::DOUBLE AS b,
        coalesce(age, median(age) OVER ())::DOUBLE AS c
    FROM airline_surveys
), moments AS (
    SELECT avg(y) AS mean_y, avg(a) AS mean_a, avg(b) AS mean_b, avg(c) AS mean_c,
        array_value(var_pop(a), covar_pop(a, b), covar_pop(a, c)) AS with_a,
        array_value(covar_pop(b, a), var_pop(b), covar_pop(b, c)) AS with_b,
        array_value(covar_pop(c, a), covar_pop(c, b), var_pop(c)) AS with_c,
        array_value(covar_pop(y, a), covar_pop(y, b), covar_pop(y, c)) AS with_y
    FROM filled WHERE y IS NOT NULL
)
-- The slopes follow from Cramer's rule, with determinants written as triple products.
SELECT id, a AS departure_delay_in_minutes, b AS flight_distance, c AS age,
    coalesce(y, mean_y + (
        (a - mean_a) * array_inner_product(with_y, array_cross_product(with_b, with_c))
        + (b - mean_b) * array_inner_product(with_a, array_cross_product(with_y, with_c))
        + (c - mean_c) * array_inner_product(with_a, array_cross_product(with_b, with_y))
    ) / nullif(array_inner_product(with_a, array_cross_product(with_b, with_c)), 0)) AS arrival_delay_in_minutes,
    y IS NULL AS arrival_imputed
FROM filled, moments
