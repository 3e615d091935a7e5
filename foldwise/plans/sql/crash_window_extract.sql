WITH recent AS (
    SELECT DISTINCT *, CASE WHEN injuries_total > 0 THEN 'injuries' ELSE 'none' END AS injuries
    FROM crashes
    WHERE crash_date > TIMESTAMP '2022-07-01'
      AND COLUMNS(* EXCLUDE (street_name, notified_at)) IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
)
SELECT crash_id, injuries, crash_date, crash_hour,
    CASE WHEN report_type = '' THEN 'UNKNOWN' ELSE report_type END AS report_type,
    num_units, posted_speed_limit, weather_condition, lighting_condition, roadway_surface_cond,
    first_crash_type, trafficway_type, prim_contributory_cause, latitude, longitude
FROM recent
