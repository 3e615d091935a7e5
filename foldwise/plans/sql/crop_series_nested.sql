WITH yields AS (
    SELECT entity, obs_year, replace(name, '_tonnes_per_hectare', '') AS crop, tonnes
    FROM crop_yields UNPIVOT (tonnes FOR name IN (COLUMNS('_tonnes_per_hectare$')))
    WHERE isfinite(tonnes)
)
SELECT entity, crop, count(tonnes)::INT AS n_observed,
    list({'obs_year': obs_year, 'tonnes': tonnes} ORDER BY obs_year) AS series
FROM (SELECT DISTINCT entity, crop FROM yields)
CROSS JOIN (SELECT DISTINCT obs_year FROM crop_yields)
LEFT JOIN yields USING (entity, crop, obs_year)
GROUP BY ALL
