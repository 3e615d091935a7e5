WITH cells AS (
    SELECT *, written IS NULL OR (column_type = 'DOUBLE' AND written LIKE '%nan') AS missing
    FROM (SELECT row_number() OVER () AS line, COLUMNS(*)::VARCHAR FROM crashes)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (line))))
    JOIN (DESCRIBE crashes) USING (column_name)
)
SELECT count(DISTINCT line) AS n_rows, count(DISTINCT column_name)::INT AS n_columns,
    (count(DISTINCT column_name) FILTER (column_type IN ('BIGINT', 'INTEGER', 'DOUBLE')))::INT AS n_numeric_columns,
    (count(DISTINCT column_name) FILTER (column_type = 'VARCHAR'))::INT AS n_text_columns,
    (n_columns - count(DISTINCT column_name) FILTER (NOT missing))::INT AS n_empty_columns,
    n_rows - count(DISTINCT line) FILTER (missing) AS n_complete_rows, count(*) FILTER (missing) AS n_missing_cells
FROM cells
