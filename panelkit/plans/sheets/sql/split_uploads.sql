-- Each upload once, with its lines and its reduced headings.
SELECT DISTINCT
    upload_id, file_name, saved_at,
    string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS pieces,
    CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END AS lines,
    [
        regexp_replace(lower(regexp_replace(h, '[^A-Za-z0-9]', '', 'g')), '^reaiid$', 'realid')
        FOR h IN string_split(lines[1], ';')[:26]
    ] AS headings
FROM sheet_uploads
