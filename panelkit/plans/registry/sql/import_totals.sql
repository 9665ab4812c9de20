-- uses: case_attribute_cells, dose_panel, daily_drugs, daily_fluids, score_panel
WITH flags AS (
    SELECT
        (COLUMNS('^(metamizol|paracetamol|ibuprofen|infusion)$') > 0)::INTEGER,
        greatest(erbrechen > 0, vomex > 0)::INTEGER AS ponv
    FROM daily_drugs FULL JOIN daily_fluids USING (id, day_no)
),
cells (saved_table, value_column, cell) AS (
    SELECT 'cases', attribute, attribute_value::DOUBLE FROM case_attribute_cells
    UNION ALL
    SELECT 'doses', name, cell
    FROM dose_panel UNPIVOT INCLUDE NULLS (cell FOR name IN (dipi, dipi_repeat))
    UNION ALL
    SELECT 'drugs', name, cell
    FROM daily_drugs UNPIVOT INCLUDE NULLS (cell FOR name IN (metamizol, paracetamol, ibuprofen))
    UNION ALL
    SELECT 'fluids', name, cell
    FROM daily_fluids UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (id, day_no))))
    UNION ALL
    SELECT 'scores_' || lower(pain_scale), name, cell
    FROM score_panel UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('kuss|faces|ppmd')))
    UNION ALL
    SELECT 'flags', name, cell FROM flags UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT
    saved_table, value_column,
    count(*) AS n_rows, count(cell) AS n_filled, coalesce(sum(cell), 0) AS total
FROM cells
GROUP BY saved_table, value_column
HAVING count(cell) > 0 OR saved_table NOT LIKE 'scores%'
