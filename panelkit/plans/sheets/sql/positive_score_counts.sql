-- uses: positive_subset
SELECT measure, interv, score, count(*) AS n_rows
FROM positive_subset UNPIVOT INCLUDE NULLS (score FOR measure IN (kuss, faces, ppmd))
GROUP BY ALL
