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
    SELECT id, satisfaction, name, CASE WHEN isfinite(x) THEN x END AS x
    FROM (
        SELECT id, satisfaction,
            COLUMNS(* EXCLUDE (id, sr, gender, customer_type, type_of_travel, travel_class, satisfaction))::DOUBLE
        FROM answers
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (id, satisfaction))))
)
SELECT segment, a.name AS col_a, b.name AS col_b, count(a.x + b.x) FILTER (segment IN ('all', a.satisfaction)) AS n,
    nullif(corr(a.x, b.x) FILTER (segment IN ('all', a.satisfaction)), 'nan') AS r
FROM numbers a JOIN numbers b ON a.id = b.id AND a.name < b.name, unnest(['all', 'Yes', 'No']) s(segment)
GROUP BY ALL
