SELECT id, (row_number() OVER (ORDER BY ('0x' || substr(md5('123:sample:' || id), 1, 13))::BIGINT, id))::INT AS draw,
    travel_class, age, satisfaction
FROM airline_surveys
QUALIFY draw <= 1000
