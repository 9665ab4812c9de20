-- uses: scores_by_sequence
SELECT
    interv,
    row_number() OVER (PARTITION BY interv ORDER BY file_name, seq)::INTEGER AS place,
    file_name, seq, pseudo_id, kuss, faces, ppmd,
    list_sum([0, kuss, faces, ppmd])::BIGINT AS sum_scales
FROM scores_by_sequence
WHERE sum_scales < 1
QUALIFY place <= 20
