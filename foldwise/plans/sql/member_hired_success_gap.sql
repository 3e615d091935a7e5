SELECT peak_id, count(*) AS n, avg(success::INT) FILTER (hired) AS hired_rate,
    avg(success::INT) FILTER (NOT hired) AS other_rate, hired_rate - other_rate AS gap
FROM expedition_members
WHERE peak_id IS NOT NULL AND hired IS NOT NULL AND success IS NOT NULL
GROUP BY peak_id
QUALIFY rank() OVER (ORDER BY n DESC) <= 15
