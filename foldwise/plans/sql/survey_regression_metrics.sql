WITH tidy AS (
    SELECT * REPLACE (
        array_to_string([upper(w[1]) || lower(w[2:])
            FOR w IN regexp_extract_all(travel_class, '[^ \t\n\v\f\r]+')], ' ') AS travel_class)
    FROM airline_surveys
), pairs AS (
    SELECT coalesce(travel_class, '(missing)') AS travel_class, arrival_delay_in_minutes AS y,
        departure_delay_in_minutes AS f
    FROM tidy WHERE isfinite(y) AND isfinite(f)
)
SELECT travel_class, unnest(['rmse', 'mae', 'rsq', 'mape']) AS metric,
    unnest([count(*), count(*), count(*), count(nullif(y, 0))]) AS n,
    unnest([sqrt(avg(pow(y - f, 2))), avg(abs(y - f)), pow(nullif(corr(y, f), 'nan'), 2),
        100 * avg(abs((y - f) / nullif(y, 0)))]) AS estimate
FROM pairs
GROUP BY travel_class
