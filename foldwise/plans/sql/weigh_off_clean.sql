WITH pumpkins AS (
    SELECT try_cast(regexp_extract(regexp_split_to_array(id, '[^A-Za-z0-9]+')[1], '[0-9]+') AS INT) AS contest_year,
        try_cast(regexp_extract(replace(weight_lbs, ',', ''), '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS weight_lbs,
        try_cast(regexp_extract(replace(ott, ',', ''), '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS ott,
        try_cast(regexp_extract(replace(place, ',', ''), '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS place,
        country, gpc_site
    FROM weigh_offs
    WHERE regexp_split_to_array(id, '[^A-Za-z0-9]+')[2] = 'P'
)
SELECT * FROM pumpkins
