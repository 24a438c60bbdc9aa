-- One row per item of each sound capture.
-- uses: sound_captures
SELECT folder, file_name, phrase, captured_at, date_read, bronze_name, wins_day,
       generate_subscripts(items, 1)::INTEGER AS item_index, unnest(items) AS item
FROM sound_captures
