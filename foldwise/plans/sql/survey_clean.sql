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
)
SELECT * REPLACE (CASE WHEN isfinite(arrival_delay_in_minutes) THEN arrival_delay_in_minutes
    ELSE avg(arrival_delay_in_minutes) FILTER (isfinite(arrival_delay_in_minutes)) OVER ()
        END AS arrival_delay_in_minutes)
FROM answers
