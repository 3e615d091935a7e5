WITH years AS (
    SELECT CASE WHEN count(*) OVER (PARTITION BY citizenship) > 100 THEN citizenship ELSE 'Other' END AS citizenship,
        climb_year::DOUBLE AS x
    FROM expedition_members WHERE expedition_members.citizenship IS NOT NULL AND climb_year IS NOT NULL
), quartiles AS (
    SELECT citizenship, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM years GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM years JOIN quartiles USING (citizenship)
)
SELECT citizenship, count(*) AS n, min(x) AS minimum, q1, avg(x) AS mean, median, q3, max(x) AS maximum,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
