-- uses: search_items
SELECT * FROM search_history
UNION
SELECT * EXCLUDE (wins_day) FROM search_items WHERE wins_day
