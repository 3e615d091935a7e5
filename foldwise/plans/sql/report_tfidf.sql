WITH reports AS (
    SELECT *, classification IN ('Class A', 'Class B') AS train FROM sighting_reports WHERE observed IS NOT NULL
), counts AS (
    SELECT report_id, train, word, count(*) AS n
    FROM (
        SELECT report_id, train,
            lower(unnest(regexp_extract_all(observed, '[\p{L}\p{Nd}]+(?:''[\p{L}\p{Nd}]+)*'))) AS word
        FROM reports)
    GROUP BY ALL
), vocabulary AS (
    SELECT word, ln(1 + (SELECT count(*) FROM reports WHERE train) / count(*)) AS idf
    FROM counts WHERE train GROUP BY word ORDER BY sum(n) DESC, word LIMIT 2000
)
SELECT report_id, word, n, n / sum(n) OVER (PARTITION BY report_id) * idf AS tfidf
FROM counts JOIN vocabulary USING (word)
