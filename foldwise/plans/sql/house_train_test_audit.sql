WITH houses AS (
    SELECT * EXCLUDE (id, sale_price), coalesce(isfinite(sale_price), false) AS train FROM house_sales
), kinds AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'numeric' END AS kind
    FROM (DESCRIBE house_sales)
), cells AS (
    SELECT * EXCLUDE (written), CASE WHEN kind != 'numeric' OR isfinite(written::DOUBLE) THEN written END AS cell
    FROM (SELECT train, COLUMNS(* EXCLUDE (train))::VARCHAR FROM houses)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (train))))
    JOIN kinds USING (column_name)
), sides AS (
    SELECT column_name, kind, count(*) FILTER (train AND cell IS NULL) AS n_missing_train,
        count(*) FILTER (NOT train AND cell IS NULL) AS n_missing_test,
        CASE WHEN kind = 'text' THEN list_sort(list_distinct(coalesce(list(cell) FILTER (train), []))) END AS a,
        CASE WHEN kind = 'text' THEN list_sort(list_distinct(coalesce(list(cell) FILTER (NOT train), []))) END AS b
    FROM cells GROUP BY column_name, kind
)
SELECT * EXCLUDE (a, b), len(a) AS n_unique_train, len(b) AS n_unique_test,
    [v FOR v IN a IF v NOT IN b] AS only_train, [v FOR v IN b IF v NOT IN a] AS only_test,
    n_missing_train + n_missing_test > 0 OR len(a) IS DISTINCT FROM len(b) AS flagged
FROM sides
