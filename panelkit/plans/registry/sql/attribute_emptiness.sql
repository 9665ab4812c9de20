-- uses: attribute_cells
SELECT
    attribute,
    count(id) - count(nullif(attribute_value, 0)) AS n_null_or_zero,
    rank() OVER (ORDER BY n_null_or_zero DESC)::INTEGER AS place,
    158 * n_null_or_zero < 125 * count(id) AS kept
FROM unnest([
    'age_in_months', 'gender', 'weight', 'groesse_cm', 'op_art', 'op_dauer_min', 'umstechungen',
    'dipidolor_01', 'sum_dipigabe', 'indikation_aber_nicht', 'fa_assistenzarzt', 'fieber',
    'nachblutung', 'entlassungtag'
]) AS listed (attribute)
LEFT JOIN attribute_cells USING (attribute)
GROUP BY attribute
