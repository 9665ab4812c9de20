-- uses: scores_by_sequence, positive_subset
SELECT
    count(*) AS n_observations,
    count(*) FILTER (interv = 1) AS n_with,
    count(*) FILTER (interv = 0) AS n_without,
    count(*) FILTER (interv IS NULL OR interv NOT IN (0, 1)) AS n_other,
    count(DISTINCT pseudo_id) AS n_children,
    count(DISTINCT pseudo_id) FILTER (interv = 1) AS n_children_treated,
    (SELECT count(*) FROM positive_subset) AS n_positive
FROM scores_by_sequence
