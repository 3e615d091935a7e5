WITH tidy AS (
    SELECT * REPLACE (
        array_to_string([upper(w[1]) || lower(w[2:])
            FOR w IN regexp_extract_all(satisfaction, '[^ \t\n\v\f\r]+')], ' ') AS satisfaction)
    FROM airline_surveys
), answers AS (
    SELECT * REPLACE (
        CASE satisfaction WHEN 'Satisfied' THEN 'Yes' WHEN 'Neutral Or Dissatisfied' THEN 'No' END AS satisfaction)
    FROM tidy
), numbers AS (
    SELECT satisfaction, name, CASE WHEN isfinite(x) THEN x END AS x
    FROM (
        SELECT satisfaction,
            COLUMNS(* EXCLUDE (id, sr, gender, customer_type, type_of_travel, travel_class, satisfaction))::DOUBLE
        FROM answers
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (satisfaction))))
), known AS (
    SELECT name AS feature, satisfaction, x FROM numbers WHERE satisfaction IS NOT NULL AND x IS NOT NULL
), quartiles AS (
    SELECT feature, satisfaction, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3
    FROM known GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM known JOIN quartiles USING (feature, satisfaction)
)
SELECT feature, satisfaction, count(*) AS n, min(x) AS minimum, q1, avg(x) AS mean, median, q3, max(x) AS maximum,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
