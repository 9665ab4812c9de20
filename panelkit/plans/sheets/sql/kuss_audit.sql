-- uses: typed_cells
SELECT
    kuss AS recorded,
    w::BIGINT + g + r + b + m AS sign_sum,
    greatest(kuss, w::BIGINT + g + r + b + m) AS reconciled,
    count(*) AS n_rows,
    count(DISTINCT pseudo_id) AS n_children
FROM typed_cells
WHERE real_id IS NOT NULL AND pseudo_id IS NOT NULL
GROUP BY ALL
