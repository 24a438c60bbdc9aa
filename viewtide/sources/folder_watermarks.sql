-- The watermark of each landing folder; 1970-01-01 if it is missing or no date.
SELECT folder,
       coalesce(CASE WHEN regexp_full_match(watermark, '\d{4}-\d\d-\d\d') THEN try_cast(watermark AS DATE) END,
                DATE '1970-01-01') AS watermark
FROM (VALUES ('search'), ('channels'), ('videos')) AS kinds (folder)
LEFT JOIN watermarks USING (folder)
