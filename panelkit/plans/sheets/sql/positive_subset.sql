-- uses: scores_by_sequence
SELECT *, list_sum([0, kuss, faces, ppmd])::BIGINT AS sum_scales
FROM scores_by_sequence
WHERE sum_scales > 0
