WITH patterns AS (
    SELECT coalesce(string_agg(name, ',' ORDER BY name) FILTER (missing), '(none)') AS pattern,
        (count(*) FILTER (missing))::INT AS n_columns
    FROM (
        SELECT member_id, COLUMNS(* EXCLUDE (member_id)) IS NULL
        FROM (SELECT * REPLACE (nullif(age, 'nan') AS age, nullif(highpoint_metres, 'nan') AS highpoint_metres)
              FROM expedition_members)
    ) UNPIVOT (missing FOR name IN (COLUMNS(* EXCLUDE (member_id))))
    GROUP BY member_id
)
SELECT pattern, n_columns, count(*) AS n, n / sum(n) OVER () AS share FROM patterns GROUP BY pattern, n_columns
