WITH arrived AS (
    SELECT *, row_number() OVER (ORDER BY notified_at NULLS LAST, crash_id) AS arrival
    FROM (SELECT DISTINCT * FROM crashes)
), cells AS (
    SELECT crash_id, name, min(arrival) OVER (PARTITION BY name, level) AS first_arrival
    FROM arrived UNPIVOT (level FOR name IN (
        street_name, report_type, weather_condition, lighting_condition,
        roadway_surface_cond, first_crash_type, trafficway_type, prim_contributory_cause
    ))
), coded AS (
    SELECT crash_id, name, dense_rank() OVER (PARTITION BY name ORDER BY first_arrival) AS code FROM cells
)
SELECT
    crash_id,
    max(code) FILTER (name = 'street_name') AS street_name_code,
    max(code) FILTER (name = 'report_type') AS report_type_code,
    max(code) FILTER (name = 'weather_condition') AS weather_condition_code,
    max(code) FILTER (name = 'lighting_condition') AS lighting_condition_code,
    max(code) FILTER (name = 'roadway_surface_cond') AS roadway_surface_cond_code,
    max(code) FILTER (name = 'first_crash_type') AS first_crash_type_code,
    max(code) FILTER (name = 'trafficway_type') AS trafficway_type_code,
    max(code) FILTER (name = 'prim_contributory_cause') AS prim_contributory_cause_code
FROM arrived LEFT JOIN coded USING (crash_id)
GROUP BY crash_id
