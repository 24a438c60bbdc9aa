-- uses: sound_captures, search_hits, newest_readings
SELECT phrase,
       row_number() OVER (
           PARTITION BY phrase
           ORDER BY subscriber_count DESC NULLS LAST, view_count DESC NULLS LAST, search_position)::INTEGER
           AS popularity_rank,
       channel_id, channel_title, search_position, subscriber_count, view_count
FROM search_hits JOIN newest_readings USING (channel_id)
WHERE file_name IN (SELECT arg_max(file_name, captured_at) FROM sound_captures WHERE folder = 'search' GROUP BY phrase)
QUALIFY popularity_rank <= 5
