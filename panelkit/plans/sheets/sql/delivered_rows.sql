-- uses: current_uploads
WITH lines AS (
    SELECT
        file_name, upload_id, headings,
        generate_subscripts(lines, 1)::INTEGER - 1 AS row_no,
        string_split(unnest(lines), ';') AS fields
    FROM current_uploads
),
wanted AS (
    SELECT *, unnest(
        ['realid', 'pseudo', 'time', 'kuss', 'w', 'g', 'r', 'b', 'm', 'faces', 'interv']
            || ['p' || n FOR n IN range(1, 16)]
    ) AS heading
    FROM lines
    WHERE row_no > 0
),
cells AS (
    SELECT
        file_name, row_no, upload_id, heading,
        CASE WHEN list_contains(headings, heading)
            THEN nullif(fields[list_position(headings, heading)], '') ELSE 'N' END AS cell
    FROM wanted
)
SELECT * FROM cells PIVOT (first(cell) FOR heading IN (
    'realid' AS real_id, 'pseudo' AS pseudo_id, 'time' AS time_code,
    'p1', 'p2', 'p3', 'p4', 'p5', 'p6', 'p7', 'p8', 'p9', 'p10', 'p11', 'p12', 'p13', 'p14', 'p15',
    'kuss', 'w', 'g', 'r', 'b', 'm', 'faces', 'interv'
))
