-- uses: sound_captures, captured_items
WITH headers AS (
    SELECT file_name,
           document ->> '$.kind' AS response_kind,
           try_cast(document ->> '$.pageInfo.totalResults' AS BIGINT) AS total_results,
           try_cast(document ->> '$.pageInfo.resultsPerPage' AS BIGINT) AS results_per_page,
           document ->> '$.nextPageToken' AS next_page_token,
           document ->> '$.regionCode' AS region_code
    FROM sound_captures
)
SELECT folder, file_name, item_index,
       item ->> if(folder = 'search', '$.snippet.channelId', '$.id') AS item_id,
       item ->> '$.etag' AS item_etag,
       headers.* EXCLUDE (file_name)
FROM captured_items JOIN headers USING (file_name)
