-- uses: sound_captures, folder_watermarks
SELECT bronze_name, file_name AS source_name, date_read, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM sound_captures JOIN folder_watermarks USING (folder)
WHERE wins_day AND date_read > watermark
