WITH levels AS (
    SELECT died, success AS summited, coalesce((10 * floor(climb_year / 10))::BIGINT::VARCHAR, '(missing)') AS decade,
        coalesce((10 * floor(CASE WHEN isfinite(age) THEN age END / 10))::BIGINT::VARCHAR, '(missing)') AS age,
        coalesce(success::VARCHAR, '(missing)') AS success, nullif(season, 'Unknown') AS season,
        CASE WHEN peak_name IS NULL OR 20 * count(*) OVER (PARTITION BY peak_name) > count(peak_name) OVER ()
            THEN peak_name ELSE 'Other' END AS peak
    FROM expedition_members
)
SELECT dimension, level, count(*) AS n, avg(died::INT) AS died_rate, avg(summited::INT) AS success_rate
FROM levels UNPIVOT (level FOR dimension IN (decade, age, success, season, peak))
GROUP BY ALL
