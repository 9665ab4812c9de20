-- uses: scores_by_sequence
SELECT
    pseudo_id,
    count(kuss) AS n_kuss,
    count(faces) AS n_faces,
    count(kuss + faces) AS n_both,
    count(DISTINCT file_name) AS n_files
FROM scores_by_sequence
GROUP BY pseudo_id
HAVING n_kuss > 0 AND n_faces > 0
