-- uses: file_names, folder_watermarks
SELECT folder,
       watermark AS old_watermark,
       greatest(watermark, max(date_read)) AS new_watermark,
       count(*) FILTER (date_read > watermark) AS new_files,
       count(*) FILTER (date_read <= watermark) AS old_files,
       count(*) FILTER (NOT is_capture) AS ignored_files
FROM folder_watermarks LEFT JOIN file_names USING (folder)
GROUP BY folder, watermark
