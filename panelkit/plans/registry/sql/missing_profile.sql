-- uses: export_emptiness
SELECT
    column_label, n_null, n_null_or_zero,
    100 * n_null / nullif(n_rows, 0) AS pct_null,
    100 * n_null_or_zero / nullif(n_rows, 0) AS pct_null_or_zero,
    rtrim(rtrim(printf('%d.%03d', thousandths // 1000, thousandths % 1000), '0'), '.') || ' %'
        AS pct_text,
    rank() OVER (ORDER BY n_null_or_zero DESC)::INTEGER AS place
FROM (
    SELECT *, (n_null_or_zero * 1000000 // nullif(n_rows, 0) + 5) // 10 AS thousandths
    FROM export_emptiness
)
