-- Each channel's newest reading.
SELECT channel_id, date_read, view_count, subscriber_count, video_count
FROM channel_history
QUALIFY 1 = row_number() OVER (
    PARTITION BY channel_id
    ORDER BY date_read DESC, view_count DESC NULLS LAST, subscriber_count DESC NULLS LAST, video_count DESC NULLS LAST)
