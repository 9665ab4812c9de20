-- Day, slot, reading and measure are read off the column names.
WITH numbers AS (
    SELECT
        nr,
        COLUMNS('^(awr|x4h|x8h|x[12]_tag_(mo|mi|a))_.*(kuss|faces|ppmd|dipi)')
    FROM (
        SELECT * EXCLUDE (awr_kuss_1515) REPLACE (
            CASE WHEN regexp_full_match(x4h_faces, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN TRY_CAST(x4h_faces AS DOUBLE) END AS x4h_faces
        )
        FROM survey_wide
    )
)
SELECT
    nr,
    name AS source_column,
    CASE WHEN name LIKE 'x1%' THEN 1 WHEN name LIKE 'x2%' THEN 2 ELSE 0 END AS day_no,
    CASE
        WHEN regexp_matches(name, '^awr|_tag_mo_') THEN 0
        WHEN regexp_matches(name, '^x4h|_tag_mi_') THEN 1
        ELSE 2
    END AS slot,
    CASE WHEN contains(name, '_15') THEN 'second' ELSE 'first' END AS reading,
    CASE
        WHEN contains(name, 'ja') THEN 'dipi_given'
        ELSE regexp_extract(name, 'kuss|faces|ppmd|dipi_mg')
    END AS measure,
    CASE WHEN isfinite(cell) THEN cell END AS cell_value
FROM numbers UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (nr))))
