-- uses: judged_files
SELECT folder, file_name, landed_at,
       CASE WHEN NOT is_capture THEN 'bad_name'
            WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
            WHEN document IS NULL THEN 'bad_json'
            ELSE 'no_items' END AS reason,
       coalesce(strlen(body), 0) AS body_bytes
FROM judged_files
WHERE file_name <> 'watermark.json' AND NOT (is_capture AND is_sound)
