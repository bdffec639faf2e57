-- rating_updates_per_hour: expected result in DuckDB SQL over the raw tables.
SELECT to_timestamp(floor(epoch(file_modification_time) / 3600) * 3600) AS window_start,
       count(*) AS rows, count(DISTINCT file_name) AS files, count(DISTINCT Club) AS clubs
FROM club_ratings
GROUP BY 1
