WITH members AS (
    SELECT
        expedition_id, died, success,
        if(isfinite(age), age, NULL) AS age,
        if(isfinite(highpoint_metres), highpoint_metres, NULL) AS highpoint
    FROM expedition_members
    WHERE expedition_id IS NOT NULL
)
SELECT
    expedition_id,
    count(*) AS n_members,
    if(bool_or(died IS NULL), NULL, count(*) FILTER (died)) AS n_died,
    if(bool_or(success IS NULL), NULL, count(*) FILTER (success) / count(*)) AS success_rate,
    if(bool_or(age IS NULL), NULL, avg(age)) AS mean_age,
    if(bool_or(age IS NULL), NULL, stddev_samp(age)) AS sd_age,
    if(bool_or(highpoint IS NULL), NULL, max(highpoint)) AS max_highpoint,
    sum(died::INT)::BIGINT AS n_died_known,
    avg(success::INT) AS success_rate_known,
    avg(age) AS mean_age_known,
    stddev_samp(age) AS sd_age_known,
    max(highpoint) AS max_highpoint_known
FROM members
GROUP BY expedition_id
