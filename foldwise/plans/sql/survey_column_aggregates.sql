WITH typed AS (
    SELECT {'text': COLUMNS(*)::VARCHAR, 'number': TRY_CAST(COLUMNS(*) AS DOUBLE), 'type': typeof(COLUMNS(*))}
    FROM (SELECT * EXCLUDE (id, sr) FROM airline_surveys)
), cells AS (
    SELECT column_name, cell.type <> 'VARCHAR' AS is_number,
        CASE WHEN NOT is_number THEN cell.text END AS text,
        CASE WHEN is_number AND isfinite(cell.number) THEN cell.number END AS number
    FROM (UNPIVOT typed ON COLUMNS(*) INTO NAME column_name VALUE cell)
), counts AS (
    SELECT column_name, text, number, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY column_name) AS known,
        sum(count(*)) OVER (PARTITION BY column_name ORDER BY number) AS upto
    FROM cells
    WHERE text IS NOT NULL OR number IS NOT NULL
    GROUP BY column_name, text, number
), statistics AS (
    -- Each value is added once for every smaller row and subtracted once for every larger one.
    SELECT column_name, sum(n / known * log2(known / n)) AS entropy,
        sum(number * n * ((upto - n) - (known - upto)) / nullif(known * (known - 1) / 2, 0)) AS mean_difference
    FROM counts
    GROUP BY column_name
), all_columns AS (
    SELECT column_name, is_number, count(*) FILTER (text IS NULL AND number IS NULL) AS n_missing FROM cells GROUP BY ALL
)
SELECT column_name, statistic, value
FROM (
    SELECT column_name, is_number,
        unnest(['n_missing', 'entropy', 'mean_difference']) AS statistic,
        unnest([n_missing::DOUBLE, entropy, mean_difference]) AS value
    FROM all_columns LEFT JOIN statistics USING (column_name)
)
WHERE is_number OR statistic <> 'mean_difference'
