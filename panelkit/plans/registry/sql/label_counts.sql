-- uses: export_numbers, export_columns
WITH labels AS (
    SELECT value_labels.* FROM value_labels JOIN export_columns USING (column_label)
    WHERE column_type = 'DOUBLE'
),
entries AS (
    SELECT column_label, code_value, code_text, 0 AS n FROM labels
    UNION ALL
    SELECT column_label, cell, CASE WHEN cell IS NULL THEN 'missing' END, 1
    FROM export_numbers
    WHERE column_label IN (SELECT column_label FROM labels)
)
SELECT column_label, code_value, max(code_text) AS code_text, sum(n)::BIGINT AS n_forms
FROM entries
GROUP BY ALL
