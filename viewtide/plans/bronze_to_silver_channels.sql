-- uses: channel_items
SELECT * FROM channel_history
UNION
SELECT * EXCLUDE (wins_day) FROM channel_items WHERE wins_day
