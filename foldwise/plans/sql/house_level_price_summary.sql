WITH priced AS (
    SELECT *, ln(sale_price) AS y FROM house_sales WHERE isfinite(sale_price) AND sale_price > 0
), kinds AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'numeric' END AS kind
    FROM (DESCRIBE house_sales)
), cells AS (
    SELECT * EXCLUDE (written), CASE WHEN kind != 'numeric' OR isfinite(written::DOUBLE) THEN written END AS cell
    FROM (SELECT y, COLUMNS(* EXCLUDE (y))::VARCHAR FROM priced)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (y))))
    JOIN kinds USING (column_name)
)
SELECT column_name AS feature, coalesce(cell, '(missing)') AS level, count(*) AS n, avg(y) AS mean,
    stddev_samp(y) AS sd, sd / sqrt(n) AS sem, mean - 1.96 * sem AS lwr, mean + 1.96 * sem AS uppr,
    (row_number() OVER (PARTITION BY feature ORDER BY round(mean, 9), level))::INT AS level_rank
FROM cells
WHERE kind = 'text' OR column_name IN ('overall_qual', 'overall_cond', 'fireplaces')
GROUP BY feature, level
