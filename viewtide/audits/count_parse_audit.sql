-- uses: captured_items
WITH fields AS (
    SELECT folder, date_read, item,
           unnest(CASE folder WHEN 'channels' THEN ['viewCount', 'subscriberCount', 'videoCount']
                              WHEN 'videos' THEN ['viewCount', 'likeCount', 'commentCount'] END) AS field_name
    FROM captured_items
),
typed AS (
    SELECT *, item ->> ('$.statistics.' || field_name) AS raw,
           try_cast(regexp_extract(raw, '^\d+$') AS BIGINT) AS number
    FROM fields
)
SELECT folder, date_read, field_name,
       count(*) FILTER (raw IS NULL) AS missing,
       count(number) AS parsed,
       count(*) FILTER (raw IS NOT NULL AND number IS NULL) AS malformed,
       count(*) FILTER (number > 2147483647) AS over_32_bits,
       max(number) AS max_value
FROM typed
GROUP BY ALL
