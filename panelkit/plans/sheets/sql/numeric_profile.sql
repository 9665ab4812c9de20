-- uses: measure_names, identified_cells, scores_by_sequence
WITH listed AS (
    SELECT 'imported' AS population, measure FROM measure_names
    UNION ALL
    SELECT 'kuss_known', measure FROM measure_names WHERE len(measure) = 1
),
cells AS (
    SELECT 'imported' AS population, measure, cell::BIGINT AS cell FROM identified_cells
    UNION ALL
    SELECT 'kuss_known', measure, cell
    FROM scores_by_sequence UNPIVOT INCLUDE NULLS (cell FOR measure IN (w, g, r, b, m))
    WHERE kuss IS NOT NULL
),
binned AS (
    SELECT
        *,
        cell IS NULL AS absent,
        8 * (cell - min(cell) OVER same) // greatest(max(cell) OVER same - min(cell) OVER same, 1)
            AS bin
    FROM cells
    WINDOW same AS (PARTITION BY population, measure)
)
SELECT
    population, measure,
    100 * avg(absent::INTEGER) AS missing_rate, avg(cell) AS mean, stddev_samp(cell) AS sd,
    count(*) FILTER (bin = 0) AS bin0, count(*) FILTER (bin = 1) AS bin1,
    count(*) FILTER (bin = 2) AS bin2, count(*) FILTER (bin = 3) AS bin3,
    count(*) FILTER (bin = 4) AS bin4, count(*) FILTER (bin = 5) AS bin5,
    count(*) FILTER (bin = 6) AS bin6, count(*) FILTER (bin >= 7) AS bin7
FROM listed LEFT JOIN binned USING (population, measure)
GROUP BY ALL
