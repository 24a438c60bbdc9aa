WITH newest AS (
    SELECT *
    FROM video_history
    WHERE view_count IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY channel_id, video_id ORDER BY date_read DESC, view_count DESC, title DESC NULLS LAST)
)
SELECT channel_id,
       row_number() OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id)::INTEGER AS view_rank,
       video_id, title, view_count,
       view_count / nullif(sum(view_count) OVER (PARTITION BY channel_id), 0) AS view_share
FROM newest
QUALIFY view_rank <= 10
