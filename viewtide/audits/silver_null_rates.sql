WITH cells AS (
    SELECT 'search' AS kind, *
    FROM (UNPIVOT (SELECT date_read, COLUMNS(* EXCLUDE (date_read)) IS NULL FROM search_history)
          ON COLUMNS(* EXCLUDE (date_read)) INTO NAME column_name VALUE is_null)
    UNION ALL SELECT 'channels', *
    FROM (UNPIVOT (SELECT date_read, COLUMNS(* EXCLUDE (date_read)) IS NULL FROM channel_history)
          ON COLUMNS(* EXCLUDE (date_read)))
    UNION ALL SELECT 'videos', *
    FROM (UNPIVOT (SELECT date_read, COLUMNS(* EXCLUDE (date_read)) IS NULL FROM video_history)
          ON COLUMNS(* EXCLUDE (date_read)))
)
SELECT kind, date_read, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
       null_count / row_count AS null_share,
       sum(null_count) OVER earlier / sum(row_count) OVER earlier AS null_share_before
FROM cells
GROUP BY kind, date_read, column_name
WINDOW earlier AS (PARTITION BY kind, column_name ORDER BY date_read ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
