WITH facts AS (
    SELECT uid, COLUMNS(['latitude', 'longitude', 'garage_spaces', 'year_built', 'lot_size_sq_ft', 'avg_school_rating',
        'num_of_bathrooms', 'num_of_bedrooms'])::DOUBLE
    FROM home_listings
), ranks AS (
    SELECT uid, name, rank() OVER (PARTITION BY name ORDER BY x) + (count(*) OVER (PARTITION BY name, x) - 1) / 2 AS r
    FROM (SELECT * FROM facts WHERE isfinite(COLUMNS(* EXCLUDE (uid))))
        UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (uid))))
)
SELECT a.name AS col_a, b.name AS col_b, count(*) AS n, nullif(corr(a.r, b.r), 'nan') AS rho
FROM ranks a JOIN ranks b ON a.uid = b.uid AND a.name < b.name
GROUP BY ALL
