WITH block(source_column, day_no, category, unit) AS (
    VALUES
        ('op_tag_trinkmennge_ml', 0, 'trinkmenge', 'ml'), ('op_tag_infusion_ml', 0, 'infusion', 'ml'),
        ('x1_tag_trinkmenge_ml', 1, 'trinkmenge', 'ml'), ('x1_tag_infusion_ml', 1, 'infusion', 'ml'),
        ('x2_tag_trinkmenge_ml', 2, 'trinkmenge', 'ml'), ('x2_tag_infusion_ml', 2, 'infusion', 'ml'),
        ('erbrechen_op', 0, 'erbrechen', 'count'), ('erbrechen_1', 1, 'erbrechen', 'count'),
        ('erbrechen_2_uhrzeit', 2, 'erbrechen', 'count'),
        ('vome', 0, 'vomex', 'count'), ('vome1', 1, 'vomex', 'count'), ('vome2', 2, 'vomex', 'count')
),
cells AS (
    FROM (SELECT nr, COLUMNS('_ml$|^erbrechen_|^vome') FROM survey_wide)
    UNPIVOT INCLUDE NULLS (cell_value FOR source_column IN (COLUMNS(* EXCLUDE (nr))))
)
SELECT nr, source_column, day_no, category, unit, cell_value
FROM cells JOIN block USING (source_column)
QUALIFY count(cell_value) OVER (PARTITION BY nr) > 0
