WITH cells AS (
    SELECT
        file_name, row_no, measure, cell_text,
        TRY_CAST(regexp_extract(cell_text, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT) AS whole,
        if(measure IN ('kuss', 'faces'), 10, if(len(measure) = 1, 2, 1)) AS top
    FROM sheet_rows UNPIVOT (cell_text FOR measure IN (COLUMNS('^(p\d+|kuss|.|faces|interv)$')))
    WHERE trim(cell_text, ' ') NOT IN ('', 'N')
)
SELECT
    file_name, row_no, measure, cell_text,
    CASE
        WHEN whole IS NULL THEN 'unreadable'
        WHEN whole < 0 OR whole > top THEN 'out_of_range'
        WHEN trim(split_part(cell_text, '.', 2), '0 ') <> '' THEN 'fractional'
    END AS problem
FROM cells
WHERE problem IS NOT NULL
