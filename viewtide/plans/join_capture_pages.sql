-- uses: sound_captures
SELECT bronze_name,
       count(*)::INTEGER AS pages,
       first(document ->> '$.etag' ORDER BY captured_at) AS etag,
       flatten(list(
           list_transform(items, lambda item: item ->> if(folder = 'search', '$.snippet.channelId', '$.id'))
           ORDER BY captured_at)) AS item_ids
FROM sound_captures
GROUP BY bronze_name
