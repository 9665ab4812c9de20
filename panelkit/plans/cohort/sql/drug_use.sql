WITH cells AS (
    FROM (SELECT DISTINCT * FROM cohort_drugs)
    UNPIVOT INCLUDE NULLS (cell FOR drug IN (metamizol, paracetamol, ibuprofen))
)
SELECT
    drug,
    count(case_id) AS n_rows,
    count(*) FILTER (cell <> 0) AS n_nonzero,
    count(DISTINCT case_id) FILTER (cell <> 0) AS n_cases
FROM (VALUES ('metamizol'), ('paracetamol'), ('ibuprofen')) AS drugs (drug)
LEFT JOIN cells USING (drug)
GROUP BY drug
