-- Video items as silver rows without their new fields.
-- uses: wide_video_items
SELECT * EXCLUDE (new_fields) FROM wide_video_items
