-- The observations on the time axis before any is excluded.
-- uses: typed_cells
WITH filled AS (
    SELECT
        coalesce(
            last_value(COLUMNS('_id$') IGNORE NULLS) OVER (file ROWS UNBOUNDED PRECEDING),
            first_value(COLUMNS('_id$') IGNORE NULLS)
                OVER (file ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        ),
        regexp_replace(regexp_replace(time_code, 'D', ''), 'postOP', '01') AS code,
        CASE WHEN COLUMNS('^p\d+$') > 0 THEN 1 ELSE COLUMNS('^p\d+$') END,
        kuss, w, g, r, b, m, faces, interv
    FROM typed_cells
    WHERE list_sum([*COLUMNS('^(p\d+|kuss|.|faces|interv)$')]) > 0
    WINDOW file AS (PARTITION BY file_name ORDER BY row_no)
),
observations AS (
    SELECT DISTINCT
        real_id, pseudo_id,
        TRY_CAST(code[1] AS INTEGER) AS day_no,
        TRY_CAST(code[2] AS INTEGER) AS slot,
        3 * day_no + slot AS time_axis,
        COLUMNS('^(p\d+|kuss|.|faces|interv)$')
    FROM filled
    WHERE regexp_matches(code, '^[0-9]{2}')
        AND time_axis <= 14
        AND list_sum([*COLUMNS('^(p\d+|kuss|.|faces|interv)$')]) > 0
)
SELECT
    * EXCLUDE (items),
    CASE WHEN time_axis <> 1 THEN items END AS ppmd,
    list_sum([w, g, r, b, m])::BIGINT AS kuss_sum,
    list_sum([kuss, faces, trunc(2 * items / 3)::BIGINT])::BIGINT AS weighted_score
FROM (SELECT *, list_sum([*COLUMNS('^p\d+$')])::BIGINT AS items FROM observations)
