WITH totals AS (
    SELECT l_orderkey, sum(l_quantity) FILTER (isfinite(l_quantity)) AS qty,
        sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS revenue
    FROM lineitem GROUP BY ALL HAVING qty IS NOT NULL AND revenue IS NOT NULL
), split AS (
    SELECT qty, revenue, floor(0.75 * count(*) OVER (PARTITION BY c_mktsegment)) >= row_number() OVER (
        PARTITION BY c_mktsegment
        ORDER BY ('0x' || substr(md5('123:split:' || o_orderkey), 1, 13))::BIGINT, o_orderkey) AS train
    FROM totals JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
), line AS (
    SELECT count(*) AS n_train, regr_intercept(revenue, qty) AS intercept, regr_slope(revenue, qty) AS slope
    FROM split WHERE train
)
SELECT n_train, count(*) AS n_test, intercept, slope, sqrt(avg(pow(revenue - intercept - slope * qty, 2))) AS rmse,
    avg(abs(revenue - intercept - slope * qty)) AS mae, pow(corr(revenue, intercept + slope * qty), 2) AS rsq
FROM split, line
WHERE NOT train
GROUP BY ALL
