-- uses: newest_readings
WITH week_ago AS (
    SELECT channel_id, first(view_count ORDER BY date_read DESC, view_count DESC NULLS LAST) AS old_views
    FROM channel_history
    WHERE date_read <= (SELECT max(date_read) - 7 FROM channel_history)
    GROUP BY channel_id
)
SELECT channel_id, view_count, subscriber_count,
       if(view_count IS NULL, NULL, rank() OVER (ORDER BY view_count DESC NULLS LAST)) AS view_rank,
       if(subscriber_count IS NULL, NULL, rank() OVER (ORDER BY subscriber_count DESC NULLS LAST)) AS subscriber_rank,
       if(old_views IS NULL, NULL, rank() OVER (ORDER BY old_views DESC NULLS LAST)) AS view_rank_before,
       view_rank_before - view_rank AS places_gained
FROM newest_readings LEFT JOIN week_ago USING (channel_id)
