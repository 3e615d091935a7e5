WITH located AS (
    SELECT DISTINCT * FROM crashes
    WHERE injuries_total IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) AND latitude > 0
), frame AS (
    SELECT min(longitude) AS west, max(longitude) - west AS width, min(latitude) AS south,
        max(latitude) - south AS height
    FROM located
), centres AS (
    SELECT c::INT AS hex_col, r::INT AS hex_row, c + abs(r) % 2 / 2 AS u, r * (sqrt(3) / 2) AS v
    FROM range(-1, 14) a(c), range(-1, 16) b(r)
), placed AS (
    SELECT * FROM located, frame, centres
    QUALIFY 1 = row_number() OVER (PARTITION BY crash_id ORDER BY
        pow(coalesce((longitude - west) / nullif(width, 0) * 12, 0) - u, 2)
        + pow(coalesce((latitude - south) / nullif(height, 0) * 12, 0) - v, 2), hex_row, hex_col DESC)
)
SELECT hex_col, hex_row, west + u / 12 * width AS centre_longitude, south + v / 12 * height AS centre_latitude,
    count(*) AS n, avg((injuries_total > 0)::INT) AS injury_rate
FROM placed
GROUP BY ALL
