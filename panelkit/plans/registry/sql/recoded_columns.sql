-- The new names are composed from what each column means, not by the renaming rules.
-- uses: export_emptiness
WITH prefixes (prefix, time) AS (
    VALUES
        ('awr_', '0_0'), ('x4h_', '0_1'), ('x8h_', '0_2'),
        ('x1_tag_mo_', '1_0'), ('x1_tag_mi_', '1_1'), ('x1_tag_a_', '1_2'),
        ('x2_tag_mo_', '2_0'), ('x2_tag_mi_', '2_1'), ('x2_tag_a_', '2_2')
),
named AS (
    SELECT
        column_label AS source_column,
        regexp_extract(column_label, 'kuss|faces|ppmd') AS score,
        time || if(contains(column_label, '_15'), '_second#', '#') || score AS new_name,
        n_rows - n_null AS n_filled
    FROM export_emptiness JOIN prefixes ON starts_with(column_label, prefix)
    WHERE score <> '' AND NOT contains(column_label, '1515')
)
SELECT source_column, new_name, row_number() OVER (ORDER BY new_name)::INT AS column_no, n_filled
FROM named
