WITH numbers AS (
    SELECT id, name, CASE WHEN isfinite(x) THEN x END AS x
    FROM (
        SELECT id,
            COLUMNS(* EXCLUDE (id, sr, gender, customer_type, type_of_travel, travel_class, satisfaction))::DOUBLE
        FROM airline_surveys
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (id))))
), pairs AS (
    SELECT a.name, b.name AS other, coalesce(abs(nullif(corr(a.x, b.x), 'nan')), 0) AS size
    FROM numbers a JOIN numbers b ON a.id = b.id AND a.name != b.name GROUP BY ALL
), means AS (
    SELECT name, avg(size) AS mean FROM pairs GROUP BY ALL
)
SELECT pairs.name AS column_name, a.mean AS mean_abs_corr, max(size) AS max_abs_corr,
    bool_or(size > 0.7 AND (round(a.mean, 9), a.name) > (round(b.mean, 9), b.name)) AS dropped
FROM pairs JOIN means a ON a.name = pairs.name JOIN means b ON b.name = other
GROUP BY ALL
