WITH tidy AS (
    SELECT * REPLACE (
        array_to_string([upper(w[1]) || lower(w[2:])
            FOR w IN regexp_extract_all(type_of_travel, '[^ \t\n\v\f\r]+')], ' ') AS type_of_travel,
        array_to_string([upper(w[1]) || lower(w[2:])
            FOR w IN regexp_extract_all(travel_class, '[^ \t\n\v\f\r]+')], ' ') AS travel_class,
        array_to_string([upper(w[1]) || lower(w[2:])
            FOR w IN regexp_extract_all(satisfaction, '[^ \t\n\v\f\r]+')], ' ') AS satisfaction)
    FROM airline_surveys
), answers AS (
    SELECT * REPLACE (
        CASE satisfaction WHEN 'Satisfied' THEN 'Yes' WHEN 'Neutral Or Dissatisfied' THEN 'No' END AS satisfaction)
    FROM tidy
), labelled AS (
    SELECT coalesce(travel_class, '(missing)') AS travel_class, coalesce(type_of_travel, '(missing)') AS type_of_travel,
        satisfaction
    FROM answers WHERE satisfaction IS NOT NULL
), segments AS (
    SELECT *, count(*) AS n, list_count([travel_class, type_of_travel, satisfaction])::INT AS depth
    FROM labelled GROUP BY ROLLUP (travel_class, type_of_travel, satisfaction)
)
SELECT *, n / sum(n) OVER (PARTITION BY [travel_class, type_of_travel][:depth - 1]) AS share,
    round_even(share * 100, 0)::INT || '%' AS caption
FROM segments
WHERE depth > 0
