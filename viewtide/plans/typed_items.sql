-- Captured items with their counts and times typed, by JSON path, and the fields that no schema declares.
-- uses: captured_items
SELECT *,
       map_from_entries(list_transform(
           ['statistics.viewCount', 'statistics.subscriberCount', 'statistics.videoCount',
            'statistics.likeCount', 'statistics.commentCount', 'snippet.categoryId'],
           lambda path: (path, try_cast(regexp_extract(item ->> ('$.' || path), '^\d+$') AS BIGINT)))) AS counts,
       map_from_entries(list_transform(
           ['snippet.publishTime', 'snippet.publishedAt'],
           lambda path: (path, try_cast(regexp_extract(
               item ->> ('$.' || path),
               '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$') AS TIMESTAMPTZ)))) AS times,
       list_sort(flatten(list_transform(
           if(folder = 'channels', ['statistics', 'topicDetails', 'contentDetails'], ['snippet']),
           lambda parent: [
               {path: parent || '.' || key, value: json_extract_string(item, '/' || parent || '/' || key),
                is_string: json_type(item, '/' || parent || '/' || key) = 'VARCHAR'}
               FOR key IN json_keys(item, '/' || parent)
               IF json_extract_string(item, '/' || parent || '/' || key) IS NOT NULL
                   AND key NOT IN ('title', 'description', 'thumbnails', 'localized')
                   AND NOT regexp_full_match(folder || ' ' || parent || '.' || key,
                       '\w+ snippet\.(channelId|channelTitle|liveBroadcastContent|publishedAt)'
                       || '|search snippet\.publishTime|videos snippet\.(tags|categoryId)'
                       || '|channels statistics\.(view|subscriber|hiddenSubscriber|video)Count'
                       || '|channels topicDetails\.topic(Ids|Categories)|channels contentDetails\.relatedPlaylists')
           ]))) AS new_fields
FROM captured_items
