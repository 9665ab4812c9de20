-- uses: slot_score_cells
WITH counts AS (
    SELECT
        measure, score,
        count(*) FILTER (interv = 0) AS without_interv,
        count(*) FILTER (interv = 1) AS with_interv
    FROM slot_score_cells
    WHERE interv IN (0, 1) AND score IS NOT NULL AND (measure <> 'ppmd' OR time_axis > 1)
    GROUP BY measure, score
    HAVING measure <> 'ppmd' OR without_interv > 0
)
SELECT
    *,
    (100 * n_rows // nullif(sum(n_rows) OVER (PARTITION BY measure, intervention), 0))::INT AS pct
FROM counts UNPIVOT (n_rows FOR intervention IN (without_interv, with_interv))
