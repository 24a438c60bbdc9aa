-- Channel items as silver rows without their new fields.
-- uses: wide_channel_items
SELECT * EXCLUDE (new_fields) FROM wide_channel_items
