-- uses: split_uploads
SELECT
    upload_id, file_name, saved_at,
    CASE
        WHEN lines IS NULL THEN 'no text'
        WHEN len(lines) = 0 THEN 'empty file'
        ELSE 'no heading for ' || concat_ws(
            ', ',
            if('realid' IN headings, NULL, 'real_id'),
            if('pseudo' IN headings, NULL, 'pseudo_id'),
            if('time' IN headings, NULL, 'time_code')
        )
    END AS reason
FROM split_uploads
WHERE list_has_all(headings, ['realid', 'pseudo', 'time']) IS NOT TRUE
