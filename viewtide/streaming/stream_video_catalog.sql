SELECT channel_id, video_id, min(date_read) OVER video AS first_seen, date_read AS last_seen,
       count(*) OVER video AS readings, view_count, like_count, comment_count, title
FROM video_history
WINDOW video AS (PARTITION BY channel_id, video_id)
QUALIFY 1 = row_number() OVER (
    video ORDER BY date_read DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
                   comment_count DESC NULLS LAST, title DESC NULLS LAST)
