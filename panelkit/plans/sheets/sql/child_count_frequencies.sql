-- uses: scores_by_sequence
SELECT counted, n_per_child, count(*) AS n_children
FROM (
    SELECT 'observations' AS counted, count(*) AS n_per_child
    FROM scores_by_sequence GROUP BY pseudo_id
    UNION ALL
    SELECT 'interventions', count(*) FROM scores_by_sequence WHERE interv = 1 GROUP BY pseudo_id
)
GROUP BY ALL
