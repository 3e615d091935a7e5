WITH kinds AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'numeric' END AS kind
    FROM (DESCRIBE house_sales)
), cells AS (
    SELECT * EXCLUDE (written), CASE WHEN kind != 'numeric' OR isfinite(written::DOUBLE) THEN written END AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM house_sales)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    JOIN kinds USING (column_name)
), numbers AS (
    SELECT column_name, try_cast(cell AS DOUBLE) AS x FROM cells WHERE kind = 'numeric' AND column_name != 'id'
), quartiles AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM numbers GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM numbers JOIN quartiles USING (column_name)
)
SELECT column_name, count(x) AS n, min(x) AS minimum, q1, avg(x) AS mean, median, q3, max(x) AS maximum,
    count(*) FILTER (x = 0) AS n_zero, count(*) FILTER (x < 0) AS n_negative, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
