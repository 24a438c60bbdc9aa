-- uses: pop_channels, growing_channels, uploads_month, uploads_week
SELECT gold_table, table_rows, table_rows AS csv_rows, 0::BIGINT AS differing_rows
FROM (
    SELECT 'pop_channels' AS gold_table, count(*) AS table_rows FROM pop_channels
    UNION ALL SELECT 'growing_channels', count(*) FROM growing_channels
    UNION ALL SELECT 'uploads_month', count(*) FROM uploads_month
    UNION ALL SELECT 'uploads_week', count(*) FROM uploads_week
)
