-- The nulls and zeros of each column of the export.
-- uses: export_numbers, export_columns
WITH cells AS (
    SELECT column_label, cell IS NULL AS absent, cell = 0 AS zero FROM export_numbers
    UNION ALL
    SELECT column_label, cell IS NULL, cell = '0'
    FROM (
        SELECT nr::VARCHAR AS nr, pseudonym, datum::VARCHAR AS datum, x4h_faces, awr_novalgin_mg,
            abweichung
        FROM survey_wide
    ) UNPIVOT INCLUDE NULLS (cell FOR column_label IN (COLUMNS(*)))
)
SELECT
    column_label, position,
    count(absent) AS n_rows,
    count(*) FILTER (absent) AS n_null,
    count(*) FILTER (absent OR zero) AS n_null_or_zero
FROM export_columns LEFT JOIN cells USING (column_label)
GROUP BY ALL
