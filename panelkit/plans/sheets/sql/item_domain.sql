-- uses: identified_cells
SELECT cell AS item_value, count(DISTINCT measure) AS n_items, count(*) AS n_cells
FROM identified_cells
WHERE measure LIKE 'p%'
GROUP BY cell
