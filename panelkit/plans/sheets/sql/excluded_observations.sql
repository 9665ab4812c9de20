-- uses: scored_slots
SELECT real_id, pseudo_id, time_axis, kuss, faces, ppmd, weighted_score, interv, reason
FROM (
    SELECT *, 'intervention_without_pain' AS reason
    FROM scored_slots WHERE weighted_score = 0 AND interv = 1
    UNION ALL
    SELECT *, 'no_score' FROM scored_slots WHERE coalesce(kuss, faces, ppmd) IS NULL
)
