-- uses: measure_names, identified_cells
SELECT
    measure,
    count(row_no) AS n_rows,
    count(row_no) - count(cell) AS n_null,
    100 * n_null / nullif(n_rows, 0) AS pct_null,
    rank() OVER (ORDER BY n_null DESC)::INTEGER AS place
FROM measure_names LEFT JOIN identified_cells USING (measure)
GROUP BY measure
