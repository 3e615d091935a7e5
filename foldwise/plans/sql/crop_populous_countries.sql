WITH latest AS (
    SELECT entity, obs_year, total_population AS people FROM land_use
    WHERE code IS NOT NULL AND entity != 'World'
    QUALIFY obs_year = max(obs_year) OVER (PARTITION BY entity)
)
SELECT * FROM latest WHERE isfinite(people) QUALIFY rank() OVER (ORDER BY people DESC) <= 30
