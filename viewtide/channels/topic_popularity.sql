WITH latest AS (
    SELECT * FROM channel_history QUALIFY date_read = max(date_read) OVER (PARTITION BY channel_id)
),
per_channel AS (
    SELECT channel_id, coalesce(max(view_count), 0) AS own_views, coalesce(max(subscriber_count), 0) AS own_subscribers,
           list_distinct(flatten(list(coalesce(topic_categories, [])))) AS topics
    FROM latest
    GROUP BY channel_id
)
SELECT topic, count(*) AS channels, sum(own_subscribers)::BIGINT AS subscribers, sum(own_views)::BIGINT AS views,
       first(channel_id ORDER BY own_views DESC, channel_id) AS top_channel_id,
       max(own_views) / nullif(sum(own_views), 0) AS top_share
FROM (SELECT *, unnest(if(len(topics) = 0, [NULL], topics)) AS topic FROM per_channel)
GROUP BY topic
