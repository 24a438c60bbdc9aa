-- uses: channel_items
SELECT * EXCLUDE (wins_day) FROM channel_items
