WITH kept AS (
    SELECT * REPLACE (nullif(total_bsmt_sf, 'nan') AS total_bsmt_sf, nullif(gr_liv_area, 'nan') AS gr_liv_area),
        CASE WHEN isfinite(sale_price) AND sale_price > 0 THEN ln(sale_price) END AS log_price
    FROM house_sales
    WHERE NOT coalesce(overall_qual = 10 AND log_price < 12.2, false)
), learned AS (
    SELECT median(total_bsmt_sf) AS basement, 5 * floor(min(year_remod_add) / 5) + 5 AS first_bin
    FROM kept WHERE log_price IS NOT NULL
)
SELECT id, CASE WHEN log_price IS NULL THEN 'test' ELSE 'train' END AS split, log_price,
    gr_liv_area + coalesce(total_bsmt_sf, basement) AS total_area,
    yr_sold - year_built AS building_age, building_age > 90 AS age_over90,
    coalesce(overall_cond BETWEEN 1 AND 3, false) AS cond_is123, coalesce(overall_cond = 4, false) AS cond_is4,
    CASE WHEN year_remod_add IS NOT NULL THEN greatest(5 * ceil(year_remod_add / 5), first_bin)::INT END AS remod_bin,
    CASE WHEN neighborhood IN ('Brelm', 'Sovik') THEN 'BrelmSovik'
        WHEN neighborhood IN ('Nurrow', 'Maldry') THEN 'NurrowMaldry' ELSE neighborhood END AS neighborhood,
    exter_qual, coalesce(kitchen_qual, 'TA') AS kitchen_qual,
    CASE WHEN foundation IN ('CBlock', 'Stone') THEN 'CBlockStone'
        WHEN foundation IN ('PConc', 'Wood') THEN 'PConcWood' ELSE foundation END AS foundation,
    central_air, coalesce(bsmt_qual, 'NoBsmt') AS bsmt_qual, coalesce(garage_finish, 'NoGarage') AS garage_finish,
    CASE WHEN overall_qual BETWEEN 1 AND 3 THEN '123' ELSE overall_qual::VARCHAR END AS overall_qual,
    CASE WHEN fireplaces BETWEEN 2 AND 4 THEN '234' ELSE fireplaces::VARCHAR END AS fireplaces,
    CASE house_style WHEN '2.5Fin' THEN '2Story' WHEN '2.5Unf' THEN '1.5Fin' ELSE house_style END AS house_style,
    coalesce(mas_vnr_type, 'BrkFace') AS mas_vnr_type,
    CASE WHEN heating_qc IN ('Fa', 'Po') THEN 'FaPo' ELSE heating_qc END AS heating_qc
FROM kept, learned
