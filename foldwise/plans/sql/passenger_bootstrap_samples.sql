WITH slots AS (
    SELECT b::INT AS resample, passenger_id, survived, count(*) OVER (PARTITION BY b, survived) AS n,
        row_number() OVER (PARTITION BY b, survived ORDER BY passenger_id) - 1 AS place
    FROM passengers, range(1, 26) r(b) WHERE survived IS NOT NULL
), draws AS (
    SELECT resample, survived, true AS drawn,
        ('0x' || substr(md5(concat_ws(':', '123:boot', resample, survived, place)), 1, 13))::BIGINT % n AS place
    FROM slots
)
SELECT resample, passenger_id, survived, count(drawn)::INT AS times_drawn, count(drawn) = 0 AS out_of_bag
FROM slots LEFT JOIN draws USING (resample, survived, place)
GROUP BY ALL
