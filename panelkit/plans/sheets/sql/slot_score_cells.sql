-- One row per observation on the time axis and pain score.
-- uses: scores_by_slot
SELECT pseudo_id, day_no, time_axis, interv, measure, score
FROM scores_by_slot UNPIVOT INCLUDE NULLS (score FOR measure IN (kuss, faces, ppmd))
