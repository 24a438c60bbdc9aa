-- uses: file_names, folder_watermarks
SELECT folder, file_name, date_read, bronze_name, watermark
FROM file_names JOIN folder_watermarks USING (folder)
WHERE date_read > watermark
