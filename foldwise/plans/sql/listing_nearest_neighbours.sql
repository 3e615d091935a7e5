WITH located AS (
    SELECT uid, latitude, longitude FROM home_listings WHERE isfinite(latitude) AND isfinite(longitude)
), pairs AS (
    SELECT a.uid, b.uid AS neighbour_uid,
        sqrt(pow(a.latitude - b.latitude, 2) + pow(a.longitude - b.longitude, 2)) AS distance
    FROM located a JOIN located b ON a.uid != b.uid
)
SELECT uid, (row_number() OVER (PARTITION BY uid ORDER BY round(distance, 9), neighbour_uid))::INT AS neighbour_rank,
    neighbour_uid, distance
FROM pairs
QUALIFY neighbour_rank <= 5
