WITH kinds AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'numeric' END AS kind
    FROM (DESCRIBE crashes)
), cells AS (
    SELECT * EXCLUDE (written), CASE WHEN kind != 'numeric' OR isfinite(written::DOUBLE) THEN written END AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT DISTINCT * FROM crashes))
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    JOIN kinds USING (column_name)
)
SELECT column_name AS feature, coalesce(cell, '(missing)') AS level, count(*) AS n,
    n / sum(n) OVER (PARTITION BY feature) AS share
FROM cells
WHERE kind = 'text'
GROUP BY feature, level
QUALIFY rank() OVER (PARTITION BY feature ORDER BY n DESC) <= 15
