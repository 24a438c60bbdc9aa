-- Every landing file with what its name says; nulls for a file that is no capture.
WITH parts AS (
    SELECT *, regexp_extract(
        file_name,
        '(?s)^(search|channels|videos)-(.+)-(\d{4}-\d\d-\d\d)-((?:[01]\d|2[0-3])[0-5]\d[0-5]\d)\.json$',
        ['kind', 'phrase', 'day', 'time']) AS part
    FROM landing_files
),
timed AS (
    SELECT *, CASE WHEN part.kind = folder AND part.day >= '0001'
                   THEN try_strptime(part.day || ' ' || part.time, '%Y-%m-%d %H%M%S') END AS named_at
    FROM parts
)
SELECT folder, file_name, landed_at, body,
       named_at IS NOT NULL AS is_capture,
       CASE WHEN is_capture THEN part.phrase END AS phrase,
       timezone('UTC', named_at) AS captured_at,
       named_at::DATE AS date_read,
       CASE WHEN is_capture THEN concat_ws('-', folder, part.phrase, part.day) || '.json' END AS bronze_name
FROM timed
