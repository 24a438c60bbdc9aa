-- Each searched channel's newest non-null title.
SELECT channel_id,
       first(channel_title ORDER BY date_read DESC, channel_title DESC)
           FILTER (channel_title IS NOT NULL) AS channel_title
FROM search_history
GROUP BY channel_id
