-- The sound captures, each marked if it is the latest of its kind, phrase and day.
-- uses: judged_files
SELECT *, json_extract(document, '$.items[*]') AS items,
       captured_at = max(captured_at) OVER (PARTITION BY bronze_name) AS wins_day
FROM judged_files
WHERE is_capture AND is_sound
