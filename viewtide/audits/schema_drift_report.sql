-- uses: captured_items
WITH RECURSIVE objects AS (
    SELECT * FROM captured_items WHERE json_type(item) = 'OBJECT'
),
nodes AS (
    SELECT folder, file_name, date_read, item_index, NULL::VARCHAR AS field_path, item AS node FROM objects
    UNION ALL
    SELECT folder, file_name, date_read, item_index, concat_ws('.', field_path, key),
           node -> ('/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(node)) AS key FROM nodes WHERE json_type(node) = 'OBJECT')
),
fields AS (
    SELECT *, CASE coalesce(json_type(node), 'NULL')
                  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                  WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN NULL ELSE 'number' END AS json_type
    FROM nodes
)
SELECT folder, field_path, json_type,
       count(DISTINCT (file_name, item_index)) AS item_count,
       count(DISTINCT file_name) AS file_count,
       min(date_read) AS first_date,
       max(date_read) AS last_date,
       item_count / (SELECT count(*) FROM objects WHERE objects.folder = fields.folder) AS item_share
FROM fields
WHERE json_type IS NOT NULL
GROUP BY folder, field_path, json_type
