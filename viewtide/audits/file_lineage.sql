-- uses: file_names
SELECT folder, file_name, is_capture, phrase, captured_at, date_read, bronze_name,
       floor((epoch_us(landed_at) - epoch_us(captured_at)) / 1e6)::BIGINT AS delay_seconds
FROM file_names
