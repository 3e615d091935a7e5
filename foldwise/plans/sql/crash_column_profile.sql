WITH kinds AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'numeric' END AS kind
    FROM (DESCRIBE crashes)
), cells AS (
    SELECT * EXCLUDE (written), CASE WHEN kind != 'numeric' OR isfinite(written::DOUBLE) THEN written END AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crashes)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    JOIN kinds USING (column_name)
), typed AS (
    SELECT *, CASE WHEN kind = 'numeric' THEN cell::DOUBLE END AS x, CASE WHEN kind = 'text' THEN cell END AS t,
        count(*) OVER (PARTITION BY column_name, cell) AS copies
    FROM cells
)
SELECT column_name, kind, count(*) - count(cell) AS n_missing, count(cell) / count(*) AS complete_rate,
    CASE WHEN kind = 'numeric' THEN count(DISTINCT x) ELSE count(DISTINCT cell) END AS n_unique,
    avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS p0, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS p100, min(length(t))::INT AS min_length, max(length(t))::INT AS max_length,
    CASE WHEN kind = 'text' THEN count(*) FILTER (t = '') END AS n_empty,
    first(t ORDER BY copies DESC, t) FILTER (t IS NOT NULL) AS top_level
FROM typed
GROUP BY column_name, kind
