-- uses: export_emptiness
SELECT
    prune_rule, column_label,
    row_number() OVER (PARTITION BY prune_rule ORDER BY position)::INTEGER AS column_no
FROM (
    SELECT 'percent' AS prune_rule, * FROM export_emptiness WHERE 5 * n_null_or_zero <= 3 * n_rows
    UNION ALL
    SELECT 'count', * FROM export_emptiness WHERE n_null_or_zero < 125
    UNION ALL
    SELECT 'populated', * FROM export_emptiness WHERE n_rows - n_null > 10
)
