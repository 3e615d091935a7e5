WITH priced AS (
    SELECT id, ln(sale_price) AS log_price, coalesce(COLUMNS(* EXCLUDE (
        id, sale_price, lot_frontage, lot_area, year_built, year_remod_add, total_bsmt_sf, gr_liv_area, yr_sold
    ))::VARCHAR, '(missing)')
    FROM house_sales
    WHERE isfinite(sale_price) AND sale_price > 0
), boxed AS (
    SELECT
        *,
        count(*) OVER own AS n_level,
        quantile_cont(log_price, 0.25) OVER own AS q1,
        quantile_cont(log_price, 0.75) OVER own AS q3
    FROM (UNPIVOT priced ON COLUMNS(* EXCLUDE (id, log_price)) INTO NAME feature VALUE level)
    WINDOW own AS (PARTITION BY feature, level)
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM boxed
)
SELECT
    id, feature, level, n_level, log_price,
    if(log_price < low, 'low', 'high') AS side,
    if(log_price < low, low, high) AS fence,
    (count(*) OVER (PARTITION BY id))::INT AS n_flags,
    lot_area, neighborhood, overall_qual, gr_liv_area
FROM fenced JOIN house_sales USING (id)
WHERE log_price < low - 1e-9 OR log_price > high + 1e-9
