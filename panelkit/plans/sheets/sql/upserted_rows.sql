-- uses: current_uploads, delivered_rows
WITH applied AS (
    SELECT file_name FROM current_uploads AS upload
    WHERE NOT EXISTS (
        FROM sheet_rows AS stored
        WHERE stored.file_name = upload.file_name AND stored.saved_at > upload.saved_at
    )
)
SELECT * FROM delivered_rows SEMI JOIN applied USING (file_name)
UNION ALL BY NAME
SELECT * EXCLUDE (saved_at, remark) FROM sheet_rows ANTI JOIN applied USING (file_name)
