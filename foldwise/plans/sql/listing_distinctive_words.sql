WITH counts AS (
    SELECT price_range, word, count(*) AS n
    FROM (
        SELECT price_range,
            lower(unnest(regexp_extract_all(description, '[\p{L}\p{Nd}]+(?:''[\p{L}\p{Nd}]+)*'))) AS word
        FROM home_listings WHERE price_range IS NOT NULL)
    GROUP BY ALL
), shrunk AS (
    SELECT *, (n + sum(n) OVER (PARTITION BY word))::DOUBLE AS y FROM counts
), totals AS (
    SELECT *, sum(y) OVER (PARTITION BY word) AS y_word, sum(y) OVER (PARTITION BY price_range) AS y_set,
        sum(y) OVER () AS y_all
    FROM shrunk
), scored AS (
    SELECT price_range, word, n, CASE WHEN y < y_set AND y_word < y_all
        THEN (ln(y / (y_set - y)) - ln(y_word / (y_all - y_word))) / sqrt(1 / y + 1 / y_word) END AS log_odds
    FROM totals
)
SELECT * FROM scored
WHERE log_odds IS NOT NULL
QUALIFY rank() OVER (PARTITION BY price_range ORDER BY round(log_odds, 9) DESC) <= 10
