WITH counts AS (
    SELECT label, word, count(*) AS n
    FROM (
        SELECT CASE classification WHEN 'Class A' THEN 'sighting' ELSE 'possible' END AS label,
            lower(unnest(regexp_extract_all(observed, '[\p{L}\p{Nd}]+(?:''[\p{L}\p{Nd}]+)*'))) AS word
        FROM sighting_reports WHERE classification IN ('Class A', 'Class B'))
    GROUP BY ALL HAVING n > 100
), shrunk AS (
    SELECT *, (n + sum(n) OVER (PARTITION BY word))::DOUBLE AS y FROM counts
), totals AS (
    SELECT *, sum(y) OVER (PARTITION BY word) AS y_word, sum(y) OVER (PARTITION BY label) AS y_set,
        sum(y) OVER () AS y_all
    FROM shrunk
), scored AS (
    SELECT label, word, n, CASE WHEN y < y_set AND y_word < y_all
        THEN (ln(y / (y_set - y)) - ln(y_word / (y_all - y_word))) / sqrt(1 / y + 1 / y_word) END AS log_odds
    FROM totals
)
SELECT * FROM scored
