-- uses: scores_by_sequence
SELECT
    measure,
    coalesce(score::VARCHAR, 'missing') AS score_label,
    count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM scores_by_sequence) AS share
FROM scores_by_sequence UNPIVOT INCLUDE NULLS (score FOR measure IN (kuss, ppmd))
GROUP BY measure, score
