WITH counts AS (
    SELECT street_name, report_type = 'AT SCENE' AS at_scene, count(DISTINCT crash_id) AS n,
        (sum(n) OVER (PARTITION BY street_name))::BIGINT AS street_total
    FROM crashes
    WHERE street_name IS NOT NULL AND report_type IS NOT NULL
    GROUP BY street_name, at_scene
)
SELECT *, n / sum(n) OVER (PARTITION BY at_scene) AS share FROM counts WHERE street_total > 50
