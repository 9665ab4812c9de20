SELECT
    case_id,
    sum(dipi)::BIGINT AS total_dipi,
    rank() OVER (ORDER BY total_dipi DESC NULLS LAST) AS place
FROM (SELECT DISTINCT * FROM cohort_doses)
GROUP BY case_id
QUALIFY total_dipi IS NOT NULL AND 10 * place <= count(*) OVER ()
