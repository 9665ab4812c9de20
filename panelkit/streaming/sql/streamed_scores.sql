-- uses: delivered_rows
WITH typed AS (
    SELECT
        file_name, upload_id,
        row_number() OVER (PARTITION BY file_name ORDER BY row_no)::INTEGER AS seq,
        trim(COLUMNS('real_id|pseudo_id'), ' '),
        TRY_CAST(
            regexp_extract(
                coalesce(nullif(trim(COLUMNS('^(p\d+|kuss|.|faces|interv)$'), ' '), ''), '0'),
                '^([+-]?[0-9]+)(\.[0-9]+)?$',
                1
            ) AS INTEGER
        )
    FROM delivered_rows
    WHERE trim(COLUMNS('real_id|pseudo_id'), ' ') <> ''
),
corrected AS (
    SELECT
        file_name, seq, real_id, pseudo_id,
        CASE WHEN seq > 1 AND n_answered > 0 THEN least(coalesce(COLUMNS('^p\d+$'), 0), 1) END,
        total AS kuss,
        CASE WHEN total IS NOT NULL THEN COLUMNS('^.$') END,
        faces, interv, upload_id
    FROM (
        SELECT
            *,
            greatest(kuss, w::BIGINT + g + r + b + m) AS total,
            list_count([*COLUMNS('^p\d+$')]) AS n_answered
        FROM typed
    )
)
SELECT * EXCLUDE (upload_id), list_sum([*COLUMNS('^p\d+$')])::BIGINT AS ppmd, upload_id
FROM corrected
