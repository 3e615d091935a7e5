WITH strata AS (
    SELECT id,
        1 + len([q FOR q IN quantile_cont(sale_price, [0.25, 0.5, 0.75]) OVER () IF q < sale_price])::INT AS stratum
    FROM house_sales WHERE isfinite(sale_price)
), sides AS (
    SELECT *, CASE WHEN floor(0.75 * count(*) OVER (PARTITION BY stratum)) >= row_number() OVER (
        PARTITION BY stratum ORDER BY ('0x' || substr(md5('123:split:' || id), 1, 13))::BIGINT, id)
        THEN 'train' ELSE 'test' END AS split
    FROM strata
)
SELECT *, CASE WHEN split = 'train' THEN ((row_number() OVER (
    PARTITION BY stratum, split
    ORDER BY ('0x' || substr(md5('123:fold:' || id), 1, 13))::BIGINT, id) - 1) % 10 + 1)::INT END AS fold
FROM sides
