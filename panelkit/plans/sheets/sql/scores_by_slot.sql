-- uses: scored_slots
SELECT * FROM scored_slots
EXCEPT
SELECT * FROM scored_slots
WHERE (weighted_score = 0 AND interv = 1) OR coalesce(kuss, faces, ppmd) IS NULL
