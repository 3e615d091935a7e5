WITH pumpkins AS (
    SELECT try_cast(regexp_extract(regexp_split_to_array(id, '[^A-Za-z0-9]+')[1], '[0-9]+') AS INT) AS contest_year,
        try_cast(regexp_extract(replace(weight_lbs, ',', ''), '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS weight_lbs,
        try_cast(regexp_extract(replace(ott, ',', ''), '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS ott,
        try_cast(regexp_extract(replace(place, ',', ''), '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS place,
        country, gpc_site
    FROM weigh_offs
    WHERE regexp_split_to_array(id, '[^A-Za-z0-9]+')[2] = 'P'
), weighed AS (
    SELECT * FROM pumpkins WHERE weight_lbs IS NOT NULL AND country IS NOT NULL
), common AS (
    SELECT country FROM weighed GROUP BY country QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 10
), lumped AS (
    SELECT CASE WHEN country IN (FROM common) THEN country ELSE 'Other' END AS country, weight_lbs AS x FROM weighed
), quartiles AS (
    SELECT country, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM lumped GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM lumped JOIN quartiles USING (country)
)
SELECT country, count(*) AS n, q1, median, q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers, (row_number() OVER (ORDER BY median, country))::INT AS median_rank
FROM fenced
GROUP BY country, q1, median, q3
