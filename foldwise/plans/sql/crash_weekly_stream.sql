SELECT crash_date::DATE - dayofweek(crash_date)::INT AS week_start, count(*) AS n_crashes,
    count(*) FILTER (injuries_total > 0) AS n_injuries, count(*) - count(injuries_total) AS n_unknown,
    n_injuries / nullif(n_crashes - n_unknown, 0) AS injury_rate
FROM (SELECT DISTINCT * FROM crashes)
GROUP BY week_start
