WITH numbered AS (
    SELECT
        *,
        row_number() OVER (ORDER BY crash_date DESC, crash_id) AS row_position,
        count(*) OVER () - 3 * count(*) OVER () // 4 AS n_test
    FROM (SELECT DISTINCT crash_id, crash_date FROM crashes)
)
SELECT
    crash_id,
    crash_date,
    row_position,
    if(row_position <= n_test, 'test', 'train') AS split,
    if(row_position <= n_test, row_position, row_position - n_test) AS split_position,
    row_position <= n_test AND row_position = 222 AS spot_check
FROM numbered
