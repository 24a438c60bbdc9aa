-- uses: file_names
WITH seen AS (
    SELECT folder, file_name, date_read,
           timezone('Europe/Berlin', (timezone('Europe/Berlin', landed_at)::DATE + 1)::TIMESTAMP) AS first_run_at
    FROM file_names
    WHERE is_capture
),
replayed AS (
    SELECT *, greatest(DATE '1970-01-01', (
        SELECT max(date_read) FROM seen AS earlier
        WHERE earlier.folder = seen.folder AND earlier.first_run_at < seen.first_run_at)) AS watermark_then
    FROM seen
)
SELECT * FROM replayed WHERE date_read <= watermark_then
