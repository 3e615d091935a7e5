WITH past AS (
    SELECT DISTINCT * FROM crashes WHERE crash_date < TIMESTAMP '2024-01-01'
), common AS (
    SELECT name, level
    FROM past
        UNPIVOT (level FOR name IN (weather_condition, first_crash_type, trafficway_type, prim_contributory_cause))
    GROUP BY name, level
    QUALIFY 20 * count(*) >= sum(count(*)) OVER (PARTITION BY name)
)
SELECT DISTINCT crash_id, strftime(crash_date, '%a') AS crash_weekday, strftime(crash_date, '%b') AS crash_month,
    year(crash_date)::INT AS crash_year, ((dayofyear(crash_date) - 1) // 7 + 1)::INT AS crash_week,
    CASE WHEN street_name IS NULL THEN 'unknown'
        WHEN street_name IN (SELECT street_name FROM past) THEN street_name ELSE 'new' END AS street_name,
    CASE WHEN weather_condition IS NULL THEN 'unknown'
        WHEN weather_condition IN (SELECT level FROM common WHERE name = 'weather_condition')
        THEN weather_condition ELSE 'OTHER' END AS weather_condition,
    CASE WHEN first_crash_type IS NULL THEN 'unknown'
        WHEN first_crash_type IN (SELECT level FROM common WHERE name = 'first_crash_type')
        THEN first_crash_type ELSE 'OTHER' END AS first_crash_type,
    CASE WHEN trafficway_type IS NULL THEN 'unknown'
        WHEN trafficway_type IN (SELECT level FROM common WHERE name = 'trafficway_type')
        THEN trafficway_type ELSE 'OTHER' END AS trafficway_type,
    CASE WHEN prim_contributory_cause IS NULL THEN 'unknown'
        WHEN prim_contributory_cause IN (SELECT level FROM common WHERE name = 'prim_contributory_cause')
        THEN prim_contributory_cause ELSE 'OTHER' END AS prim_contributory_cause
FROM crashes
