SELECT passenger_id, CASE WHEN survived IS NULL THEN 'test' ELSE 'train' END AS split,
    CASE WHEN written IN ('Ms', 'Mlle') THEN 'Miss' WHEN written = 'Mme' THEN 'Mrs'
        WHEN written IN ('Master', 'Miss', 'Mr', 'Mrs') THEN written ELSE 'Other' END AS title,
    nullif(substr(cabin, 1, 1), '') AS deck,
    CASE WHEN sib_sp + parch = 0 THEN 'Single' WHEN sib_sp + parch > 3 THEN 'Large' ELSE 'Small' END AS family_size,
    paid < avg(paid) FILTER (survived IS NOT NULL) OVER () AS fare_below_mean
FROM (
    SELECT *, regexp_extract(full_name, ', ([A-Za-z]*)', 1) AS written, CASE WHEN isfinite(fare) THEN fare END AS paid
    FROM passengers)
