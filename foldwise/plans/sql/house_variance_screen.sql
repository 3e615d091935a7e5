WITH priced AS (
    SELECT * EXCLUDE (id, sale_price) FROM house_sales WHERE isfinite(sale_price)
), kinds AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'numeric' END AS kind
    FROM (DESCRIBE house_sales)
), cells AS (
    SELECT * EXCLUDE (written), CASE WHEN kind != 'numeric' OR isfinite(written::DOUBLE) THEN written END AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM priced)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    JOIN kinds USING (column_name)
), frequencies AS (
    SELECT column_name, sum(n) AS n_rows, coalesce(list(n ORDER BY n DESC) FILTER (cell IS NOT NULL), []) AS counts
    FROM (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL) GROUP BY ALL
)
SELECT column_name, len(counts) AS n_unique, 100 * n_unique / n_rows AS pct_unique, counts[1] / counts[2] AS freq_ratio,
    n_unique < 2 AS zero_variance, zero_variance OR (freq_ratio > 19 AND pct_unique <= 10) AS near_zero_variance
FROM frequencies
