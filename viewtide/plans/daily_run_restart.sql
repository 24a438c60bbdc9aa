-- uses: row_origins, landing_to_bronze, advance_watermarks
SELECT kind, date_read, count(*) AS row_count, count(DISTINCT channel_id) AS channels,
       (SELECT count(*) FROM landing_to_bronze AS bronze
        WHERE bronze.date_read = silver.date_read AND starts_with(bronze_name, kind)) AS bronze_files,
       (SELECT new_watermark FROM advance_watermarks WHERE folder = kind) AS final_watermark
FROM row_origins AS silver
WHERE is_stored OR (in_winners > 0 AND after_watermark)
GROUP BY kind, date_read
