WITH tidy AS (
    SELECT * REPLACE (
        array_to_string([upper(w[1]) || lower(w[2:])
            FOR w IN regexp_extract_all(gender, '[^ \t\n\v\f\r]+')], ' ') AS gender,
        array_to_string([upper(w[1]) || lower(w[2:])
            FOR w IN regexp_extract_all(customer_type, '[^ \t\n\v\f\r]+')], ' ') AS customer_type,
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
), features AS (
    SELECT coalesce(travel_class, '(missing)') AS travel_class, satisfaction,
        COLUMNS(['gender', 'customer_type', 'type_of_travel', 'gate_location', 'online_boarding', 'seat_comfort',
            'departure_arrival_time_convenient'])::VARCHAR,
        CASE WHEN age <= 10 THEN '0-10' WHEN age <= 18 THEN '11-18' WHEN age <= 25 THEN '18-25'
            WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45' WHEN age <= 50 THEN '46-50'
            WHEN age <= 64 THEN '51-64' WHEN age > 64 THEN '> 64' END AS age_group
    FROM answers WHERE satisfaction IS NOT NULL
)
SELECT feature, coalesce(cell, '(missing)') AS level, travel_class, satisfaction, count(*) AS n,
    n / sum(n) OVER (PARTITION BY feature, level, travel_class) AS share
FROM features UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (travel_class, satisfaction))))
GROUP BY feature, level, travel_class, satisfaction
