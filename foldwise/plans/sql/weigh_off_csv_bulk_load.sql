WITH fields AS (
    SELECT nullif(nullif(regexp_replace(COLUMNS('(.*)'), '[\r\n]', ' ', 'g'), ''), 'NA') AS "\1" FROM weigh_offs
), numbers AS (
    SELECT
        *,
        try_cast(
            regexp_extract(COLUMNS('^(place|weight_lbs|ott)$'), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
            AS DOUBLE
        ) AS "parsed_\1"
    FROM fields
)
SELECT
    id,
    if(isfinite(parsed_place), parsed_place, NULL) AS place,
    if(isfinite(parsed_weight_lbs), parsed_weight_lbs, NULL) AS weight_lbs,
    grower_name,
    country,
    gpc_site,
    if(isfinite(parsed_ott), parsed_ott, NULL) AS ott,
    coalesce(nullif(concat_ws(
        ',',
        if(numbers.place IS NOT NULL AND isfinite(parsed_place) IS NOT TRUE, 'place', NULL),
        if(numbers.weight_lbs IS NOT NULL AND isfinite(parsed_weight_lbs) IS NOT TRUE, 'weight_lbs', NULL),
        if(numbers.ott IS NOT NULL AND isfinite(parsed_ott) IS NOT TRUE, 'ott', NULL)
    ), ''), '(none)') AS problem_columns
FROM numbers
