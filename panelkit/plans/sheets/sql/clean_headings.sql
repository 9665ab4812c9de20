WITH RECURSIVE fields AS (
    SELECT upload_id, generate_subscripts(line, 1)::INTEGER AS column_no, unnest(line) AS heading
    FROM (
        SELECT DISTINCT
            upload_id, string_split(string_split_regex(file_text, '\r?\n')[1], ';') AS line
        FROM sheet_uploads
        WHERE file_text <> ''
    )
),
spelled AS (
    SELECT
        *,
        translate(heading, 'äöüÄÖÜ', 'aouAOU')
            .replace('ß', 'ss').replace('%', ' percent ').replace('#', ' number ')
            .regexp_replace('([a-z])([A-Z])', '\1_\2', 'g')
            .regexp_replace('[^A-Za-z0-9]+', '_', 'g')
            .trim('_').lower() AS name
    FROM fields
),
passes AS (
    SELECT upload_id, column_no, heading, if(name >= 'a', name, 'x' || name) AS name, 0 AS pass
    FROM spelled
    UNION ALL
    SELECT upload_id, column_no, heading, if(k > 1, name || '_' || k, name), pass + 1
    FROM (
        SELECT *, row_number() OVER (PARTITION BY upload_id, name ORDER BY column_no) AS k
        FROM passes
    )
    QUALIFY max(k) OVER (PARTITION BY upload_id) > 1
)
SELECT upload_id, column_no, heading, arg_max(name, pass) AS clean_name FROM passes GROUP BY ALL
