WITH used AS (
    SELECT sex, fare, survived = 1 AS event FROM passengers
        WHERE survived IN (0, 1) AND sex IS NOT NULL AND isfinite(fare)
), areas AS (
    SELECT sex, avg((1 + sign(a.fare - b.fare)) / 2) AS roc_auc
    FROM used a JOIN used b USING (sex) WHERE a.event AND NOT b.event GROUP BY ALL
)
SELECT sex, threshold, avg((fare >= threshold)::INT) FILTER (event) AS sensitivity,
    avg((fare < threshold)::INT) FILTER (NOT event) AS specificity, roc_auc
FROM (SELECT DISTINCT sex, fare AS threshold FROM used) JOIN used USING (sex) LEFT JOIN areas USING (sex)
GROUP BY ALL
