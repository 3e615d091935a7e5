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
), ranged AS (
    SELECT name AS feature, satisfaction, x, CASE name WHEN 'flight_distance' THEN 40 ELSE 30 END AS bins,
        min(x) OVER (PARTITION BY name) AS low, max(x) OVER (PARTITION BY name) - low AS width
    FROM numbers
    WHERE satisfaction IS NOT NULL AND x IS NOT NULL AND (name IN ('age', 'flight_distance') OR name LIKE '%delay%')
)
SELECT feature, satisfaction, b::INT AS bin, low + b * width / bins AS bin_low,
    low + (b + 1) * width / bins AS bin_high,
    count(*) FILTER (least(floor(bins * (x - low) / width), bins - 1) = b) AS n,
        n / (count(*) * width / bins) AS density
FROM ranged JOIN range(40) r(b) ON b < bins
WHERE width > 0
GROUP BY feature, satisfaction, b, low, width, bins
