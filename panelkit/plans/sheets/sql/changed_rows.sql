-- uses: delivered_rows
WITH delivered AS (
    SELECT *, [*COLUMNS('^(real_id|pseudo_id|time_code|p\d+|kuss|.|faces|interv)$')] AS cells
    FROM delivered_rows
),
stored AS (
    SELECT *, [*COLUMNS('^(real_id|pseudo_id|time_code|p\d+|kuss|.|faces|interv)$')] AS cells
    FROM sheet_rows
)
SELECT
    file_name, row_no, upload_id, pseudo_id, time_code,
    file_name NOT IN (SELECT file_name FROM stored) AS new_file
FROM delivered ANTI JOIN stored
    ON stored.file_name = delivered.file_name
    AND [coalesce(c, '') FOR c IN stored.cells] = [coalesce(c, '') FOR c IN delivered.cells]
