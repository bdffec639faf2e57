-- late_match_landings: expected result in DuckDB SQL over the raw tables.
WITH x AS (SELECT 1)
SELECT match_id, date, file_modification_time,
       CAST(CAST(timezone('UTC', file_modification_time) AS DATE) - date AS INTEGER) AS delay_days
FROM match_info
WHERE date IS NOT NULL AND file_modification_time > CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 30 DAY
