SELECT date_trunc('month', crash_date)::DATE AS month_start,
    count(*) AS n_crashes,
    count(*) FILTER (notified_at >= TIMESTAMP '2024-06-01') AS n_added,
    count(*) FILTER (injuries_total > 0) AS n_injuries,
    min(crash_date) AS first_crash,
    max(crash_date) AS last_crash
FROM (SELECT DISTINCT crash_id, crash_date, notified_at, injuries_total FROM crashes)
WHERE crash_date > TIMESTAMP '2022-07-01'
GROUP BY month_start
