WITH houses AS (
    SELECT * EXCLUDE (sale_price), coalesce(isfinite(sale_price), false) AS train FROM house_sales
), kinds AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'numeric' END AS kind
    FROM (DESCRIBE house_sales)
), cells AS (
    SELECT * EXCLUDE (written), CASE WHEN kind != 'numeric' OR isfinite(written::DOUBLE) THEN written END AS cell
    FROM (SELECT id, train, COLUMNS(* EXCLUDE (id, train))::VARCHAR FROM houses)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (id, train))))
    JOIN kinds USING (column_name)
), logged AS (
    SELECT *, CASE WHEN kind = 'numeric' AND try_cast(cell AS DOUBLE) > -1 THEN ln(1 + cell::DOUBLE) END AS x FROM cells
), learned AS (
    SELECT column_name, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS sd, min(cell) AS baseline,
        list(DISTINCT cell) FILTER (kind = 'text') AS levels
    FROM logged WHERE train GROUP BY ALL
)
SELECT id,
    CASE WHEN kind = 'numeric' OR cell IS NULL THEN column_name
        WHEN list_contains(levels, cell) THEN column_name || '_' || cell ELSE column_name || '_new' END AS feature,
    CASE WHEN kind = 'numeric' THEN (x - mean) / sd WHEN cell IS NOT NULL THEN 1 END AS value
FROM logged LEFT JOIN learned USING (column_name)
WHERE NOT train AND NOT coalesce(kind = 'text' AND cell = baseline, false)
