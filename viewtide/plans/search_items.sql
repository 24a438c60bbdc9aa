-- Search items as silver rows without their new fields.
-- uses: wide_search_items
SELECT * EXCLUDE (new_fields) FROM wide_search_items
