-- uses: scores_by_slot
SELECT
    time_axis,
    count(*) AS n_rows,
    count(*) FILTER (interv = 1) AS n_interventions,
    100 * n_interventions / nullif(sum(n_interventions) OVER (), 0) AS pct_of_interventions
FROM scores_by_slot
GROUP BY time_axis
