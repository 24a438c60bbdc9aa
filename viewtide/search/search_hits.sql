-- Each channel's first item in each sound search capture.
-- uses: captured_items
SELECT file_name, phrase, item ->> '$.snippet.channelId' AS channel_id, min(item_index) AS search_position,
       first(item ->> '$.snippet.channelTitle' ORDER BY item_index) AS channel_title
FROM captured_items
WHERE folder = 'search' AND (item ->> '$.snippet.channelId') IS NOT NULL
GROUP BY ALL
