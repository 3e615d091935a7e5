SELECT entity, CASE WHEN l.entity IS NULL THEN 'crop_yields' ELSE 'land_use' END AS only_in,
    count(*) AS n_years, min(obs_year) AS first_year, max(obs_year) AS last_year
FROM crop_yields c FULL JOIN land_use l USING (entity, obs_year)
WHERE c.entity IS NULL OR l.entity IS NULL
GROUP BY ALL
