WITH recent AS (
    SELECT DISTINCT *, CASE WHEN injuries_total > 0 THEN 'injuries' ELSE 'none' END AS injuries
    FROM crashes
    WHERE crash_date > TIMESTAMP '2022-07-01'
      AND COLUMNS(* EXCLUDE (street_name, notified_at)) IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
), weeks AS (
    SELECT crash_date::DATE - dayofweek(crash_date)::INT AS week_start,
        count(*) FILTER (injuries = 'injuries') AS n_injuries, count(*) FILTER (injuries = 'none') AS n_none
    FROM recent GROUP BY ALL
)
SELECT *, n_injuries / (n_injuries + n_none) AS injury_rate
FROM weeks
QUALIFY week_start > min(week_start) OVER () AND week_start < max(week_start) OVER ()
