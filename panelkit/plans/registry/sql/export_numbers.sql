-- Every cell of the export's double columns.
SELECT column_label, CASE WHEN isfinite(raw) THEN raw END AS cell
FROM (
    SELECT * EXCLUDE (nr, pseudonym, datum, x4h_faces, awr_novalgin_mg, abweichung)
    FROM survey_wide
) UNPIVOT INCLUDE NULLS (raw FOR column_label IN (COLUMNS(*)))
