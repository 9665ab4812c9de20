WITH cells AS (
    FROM (SELECT DISTINCT * FROM cohort_drugs)
    UNPIVOT INCLUDE NULLS (cell FOR drug IN (ibuprofen, metamizol, paracetamol))
),
per_drug AS (
    SELECT
        case_id, drug,
        min(cell) AS low, median(cell) AS middle, max(cell) AS high,
        coalesce(sum(cell), 0)::BIGINT AS total,
        CASE WHEN count(cell) = count(*) THEN high::BIGINT - low END AS width,
        max(cell) FILTER (day_no = 0) AS d0,
        max(cell) FILTER (day_no = 1) AS d1,
        max(cell) FILTER (day_no = 2) AS d2
    FROM cells
    GROUP BY case_id, drug
)
SELECT * FROM per_drug PIVOT (
    first(low) AS "min", first(middle) AS "median", first(high) AS "max", first(total) AS "sum",
    first(width) AS "range", first(d0) AS day0, first(d1) AS day1, first(d2) AS day2
    FOR drug IN ('ibuprofen', 'metamizol', 'paracetamol')
)
