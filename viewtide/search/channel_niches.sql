-- uses: search_hits
WITH RECURSIVE members AS (
    SELECT DISTINCT channel_id, phrase FROM search_hits
),
links AS (
    SELECT DISTINCT a.phrase, b.phrase AS other FROM members AS a JOIN members AS b USING (channel_id)
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.phrase, links.other FROM reach JOIN links ON reach.other = links.phrase
),
niches AS (
    SELECT reach.phrase, min(channel_id) AS niche_id, count(DISTINCT channel_id) AS niche_channels,
           count(DISTINCT other) AS niche_phrases
    FROM reach JOIN members ON members.phrase = reach.other
    GROUP BY reach.phrase
)
SELECT DISTINCT channel_id, niche_id, niche_channels, niche_phrases FROM members JOIN niches USING (phrase)
