-- uses: contrast_differences
SELECT
    measure, difference,
    count(*) AS n_children,
    quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75
FROM contrast_differences UNPIVOT (amount FOR difference IN (min_diff, med_diff, max_diff))
GROUP BY ALL
