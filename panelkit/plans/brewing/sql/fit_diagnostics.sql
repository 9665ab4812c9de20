-- uses: monthly_wide
WITH residuals AS (
    SELECT y, y - x * sum(x * y) OVER () / nullif(sum(x * x) OVER (), 0) AS e
    FROM (SELECT malt_and_malt_products AS x, sugar_and_syrups AS y FROM monthly_wide)
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT
    count(*) AS n_rows,
    1 - sum(e * e) / nullif(n_rows - 1, 0) / nullif(avg(y * y), 0) AS adj_r_squared,
    sum((y - e) ^ 2) / nullif(sum(e * e) / nullif(n_rows - 1, 0), 0) AS f_statistic,
    min(e) AS residual_min,
    quantile_cont(e, 0.25) AS residual_p25,
    quantile_cont(e, 0.5) AS residual_p50,
    quantile_cont(e, 0.75) AS residual_p75,
    max(e) AS residual_max
FROM residuals
