WITH used AS (
    SELECT uid, price_range AS truth, num_of_bedrooms, avg_school_rating FROM home_listings
    WHERE price_range IS NOT NULL AND num_of_bedrooms IS NOT NULL AND isfinite(avg_school_rating)
), chances AS (
    SELECT uid, truth, band,
        avg((truth = band)::INT) OVER (PARTITION BY num_of_bedrooms, avg_school_rating, band) AS chance
    FROM used, (SELECT DISTINCT truth AS band FROM used)
), scored AS (
    SELECT *, truth = band AS actual, row_number() OVER (PARTITION BY uid ORDER BY chance DESC, band) = 1 AS predicted
    FROM chances
), per_band AS (
    SELECT avg(predicted::INT) FILTER (actual) AS sensitivity,
        avg(1 - predicted::INT) FILTER (NOT actual) AS specificity,
        avg(actual::INT) FILTER (predicted) AS ppv
    FROM scored GROUP BY band
), per_pair AS (
    SELECT avg((1 + sign(a.chance - b.chance)) / 2) AS area
    FROM scored a JOIN scored b ON a.band = b.band AND a.actual AND NOT b.actual
    GROUP BY a.truth, b.truth
)
SELECT metric, (SELECT count(*) FROM used) AS n, estimate
FROM (VALUES
    ('accuracy', (SELECT avg(predicted::INT) FROM scored WHERE actual)),
    ('sensitivity', (SELECT avg(sensitivity) FROM per_band)),
    ('specificity', (SELECT avg(specificity) FROM per_band)),
    ('ppv', (SELECT avg(ppv) FROM per_band)),
    ('log_loss', (SELECT avg(-ln(chance)) FROM scored WHERE actual)),
    ('roc_auc', (SELECT avg(area) FROM per_pair))
) results(metric, estimate)
