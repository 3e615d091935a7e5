WITH known AS (
    SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare)
    FROM passengers
), train AS (
    SELECT * FROM known WHERE survived IS NOT NULL
), pairs AS (
    SELECT a.passenger_id, b.passenger_id AS donor, b.age, b.fare, b.embarked, round(list_avg([
        (a.pclass != b.pclass)::DOUBLE, (a.sex != b.sex)::DOUBLE, (a.embarked != b.embarked)::DOUBLE,
        abs(a.age - b.age) / (SELECT coalesce(nullif(max(age) - min(age), 0), 'inf'::DOUBLE) FROM train),
        abs(a.fare - b.fare) / (SELECT coalesce(nullif(max(fare) - min(fare), 0), 'inf'::DOUBLE) FROM train),
        abs(a.sib_sp - b.sib_sp) / (SELECT coalesce(nullif(max(sib_sp) - min(sib_sp), 0), 'inf'::DOUBLE) FROM train),
        abs(a.parch - b.parch) / (SELECT coalesce(nullif(max(parch) - min(parch), 0), 'inf'::DOUBLE) FROM train)
    ]), 9) AS distance
    FROM known a, train b WHERE a.age IS NULL OR a.fare IS NULL OR a.embarked IS NULL
), fills AS (
    SELECT passenger_id, list_avg(min_by(age, (distance, donor), 5) FILTER (age IS NOT NULL)) AS near_age,
        list_avg(min_by(fare, (distance, donor), 5) FILTER (fare IS NOT NULL)) AS near_fare,
        min_by(embarked, (distance, donor), 5) FILTER (embarked IS NOT NULL) AS ports
    FROM pairs WHERE distance IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT passenger_id, (age IS NULL)::INT + (fare IS NULL)::INT + (embarked IS NULL)::INT AS gaps,
        coalesce(age, near_age) AS age, coalesce(fare, near_fare) AS fare,
        coalesce(embarked,
            list_min([{'rarity': -len([o FOR o IN ports IF o = p]), 'port': p} FOR p IN ports]).port) AS port
    FROM known LEFT JOIN fills USING (passenger_id)
)
SELECT passenger_id, age, fare, port AS embarked,
    gaps - (age IS NULL)::INT - (fare IS NULL)::INT - (port IS NULL)::INT AS n_filled
FROM filled
