WITH recent AS (
    SELECT DISTINCT *, CASE WHEN injuries_total > 0 THEN 'injuries' ELSE 'none' END AS injuries
    FROM crashes
    WHERE crash_date > TIMESTAMP '2022-07-01'
      AND COLUMNS(* EXCLUDE (street_name, notified_at)) IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
), counts AS (
    SELECT 'weekday' AS feature, strftime(crash_date, '%a') AS level, injuries, count(*) AS n FROM recent GROUP BY ALL
    UNION ALL
    SELECT 'first_crash_type', first_crash_type, injuries, count(*) FROM recent GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY feature, injuries) AS share,
    (sum(n) OVER (PARTITION BY feature, level))::BIGINT AS level_total, level_total > 10000 AS common
FROM counts
