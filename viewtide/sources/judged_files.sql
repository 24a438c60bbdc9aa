-- Every landing file with its body as a JSON document if it is an object, and whether it is sound.
-- uses: file_names
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
    FROM file_names
)
SELECT *, coalesce(json_type(document, '$.items') = 'ARRAY', false) AS is_sound FROM parsed
