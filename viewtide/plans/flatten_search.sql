-- uses: search_items
SELECT * EXCLUDE (wins_day) FROM search_items
