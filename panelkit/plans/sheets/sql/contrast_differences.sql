-- uses: contrast_summary
SELECT measure, pseudo_id, sum(COLUMNS('(.*)_score') * (2 * interv - 1))::BIGINT AS '\1_diff'
FROM contrast_summary
GROUP BY measure, pseudo_id
