-- Each file's newest valid upload.
-- uses: split_uploads
SELECT * FROM split_uploads
WHERE list_has_all(headings, ['realid', 'pseudo', 'time'])
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY saved_at DESC, upload_id DESC) = 1
