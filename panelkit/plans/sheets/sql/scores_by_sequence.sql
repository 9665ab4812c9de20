-- uses: typed_cells
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY file_name ORDER BY row_no)::INTEGER AS seq,
        greatest(kuss, w::BIGINT + g + r + b + m) AS total,
        list_count([*COLUMNS('^p\d+$')]) AS n_answered
    FROM typed_cells
    WHERE real_id IS NOT NULL AND pseudo_id IS NOT NULL
),
corrected AS (
    SELECT
        file_name, seq, real_id, pseudo_id,
        CASE WHEN seq > 1 AND n_answered > 0 THEN least(coalesce(COLUMNS('^p\d+$'), 0), 1) END,
        total AS kuss,
        CASE WHEN total IS NOT NULL THEN COLUMNS('^.$') END,
        faces, interv
    FROM numbered
)
SELECT *, list_sum([*COLUMNS('^p\d+$')])::BIGINT AS ppmd FROM corrected
