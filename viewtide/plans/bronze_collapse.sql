-- uses: sound_captures
SELECT bronze_name, folder, file_name, date_read, captured_at FROM sound_captures WHERE wins_day
