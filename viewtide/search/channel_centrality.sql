-- uses: search_hits
WITH RECURSIVE members AS (
    SELECT DISTINCT channel_id, phrase FROM search_hits
),
links AS (
    SELECT DISTINCT a.channel_id, b.channel_id AS neighbour
    FROM members AS a JOIN members AS b USING (phrase)
    WHERE a.channel_id <> b.channel_id
),
nodes AS (
    SELECT channel_id, count(neighbour) AS neighbours, count(*) OVER () AS n
    FROM (SELECT DISTINCT channel_id FROM members) LEFT JOIN links USING (channel_id)
    GROUP BY channel_id
),
scores AS (
    SELECT 0 AS step, channel_id, neighbours, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, channel_id, neighbours, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(neighbours = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT neighbour AS channel_id, sum(score / neighbours) AS inflow
        FROM scores JOIN links USING (channel_id)
        GROUP BY neighbour
    ) USING (channel_id)
    WHERE step < 20
)
SELECT channel_id, neighbours, score FROM scores WHERE step = 20
