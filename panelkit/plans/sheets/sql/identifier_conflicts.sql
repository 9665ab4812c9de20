-- uses: scores_by_slot
SELECT * FROM (
    SELECT
        'real_id' AS id_kind, real_id AS id_value,
        count(DISTINCT [pseudo_id]) AS n_partners, count(*) AS n_rows
    FROM scores_by_slot GROUP BY real_id
    UNION ALL
    SELECT 'pseudo_id', pseudo_id, count(DISTINCT [real_id]), count(*)
    FROM scores_by_slot GROUP BY pseudo_id
)
WHERE n_partners >= 2
