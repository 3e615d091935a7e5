WITH priced AS (
    SELECT *, id AS house FROM house_sales WHERE isfinite(sale_price)
), kinds AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'numeric' END AS kind
    FROM (DESCRIBE house_sales)
), cells AS (
    SELECT * EXCLUDE (written), CASE WHEN kind != 'numeric' OR isfinite(written::DOUBLE) THEN written END AS cell
    FROM (SELECT house, COLUMNS(* EXCLUDE (house))::VARCHAR FROM priced)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (house))))
    JOIN kinds USING (column_name)
), bands AS (
    SELECT column_name, kind, count(*) - count(cell) AS n_missing, n_missing / count(*) AS missing_share,
        CASE WHEN missing_share <= 0.05 THEN 'Good' WHEN missing_share <= 0.4 THEN 'OK'
            WHEN missing_share <= 0.8 THEN 'Bad' ELSE 'Remove' END AS band,
        band IN ('Bad', 'Remove') AS dropped, count(*) AS n_rows
    FROM cells GROUP BY column_name, kind
), gaps AS (
    SELECT count(DISTINCT house) AS anywhere, count(DISTINCT house) FILTER (NOT dropped) AS in_kept
    FROM cells JOIN bands USING (column_name) WHERE cell IS NULL
)
SELECT bands.*, n_rows - anywhere AS complete_before, n_rows - in_kept AS complete_after FROM bands, gaps
