-- uses: export_numbers, export_emptiness
SELECT
    column_label,
    min(cell) AS min_value,
    quantile_cont(cell, 0.25) AS p25,
    quantile_cont(cell, 0.5) AS p50,
    quantile_cont(cell, 0.75) AS p75,
    max(cell) AS max_value,
    avg(cell) AS mean,
    stddev_samp(cell) AS sd,
    max(100 * n_null / nullif(n_rows, 0)) AS pct_null,
    max(100 * n_null_or_zero / nullif(n_rows, 0)) AS pct_null_or_zero,
    (100 - pct_null_or_zero) * sd AS info_weight
FROM export_columns
JOIN export_emptiness USING (column_label)
LEFT JOIN export_numbers USING (column_label)
WHERE column_type = 'DOUBLE'
GROUP BY column_label
