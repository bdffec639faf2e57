-- daily_load_counts: rows and missing values per column and UTC day of landing.
SELECT 'club_ratings' AS table_name, load_date, column_name, rows, nulls
FROM (
    SELECT CAST(file_modification_time AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS rows,
           count(*) - count("Rank") AS "Rank",
           count(*) - count("Club") AS "Club",
           count(*) - count("Country") AS "Country",
           count(*) - count("Level") AS "Level",
           count(*) - count("Elo") AS "Elo",
           count(*) - count("From") AS "From",
           count(*) - count("To") AS "To",
           count(*) - count("file_modification_time") AS "file_modification_time",
           count(*) - count("file_name") AS "file_name"
    FROM club_ratings
    GROUP BY 1
) UNPIVOT (nulls FOR column_name IN ("Rank", "Club", "Country", "Level", "Elo", "From", "To", "file_modification_time", "file_name"))
UNION ALL
SELECT 'match_info' AS table_name, load_date, column_name, rows, nulls
FROM (
    SELECT CAST(file_modification_time AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS rows,
           count(*) - count("match_id") AS "match_id",
           count(*) - count("home_team") AS "home_team",
           count(*) - count("away_team") AS "away_team",
           count(*) - count("venue") AS "venue",
           count(*) - count("date") AS "date",
           count(*) - count("file_modification_time") AS "file_modification_time"
    FROM match_info
    GROUP BY 1
) UNPIVOT (nulls FOR column_name IN ("match_id", "home_team", "away_team", "venue", "date", "file_modification_time"))
UNION ALL
SELECT 'match_stats' AS table_name, load_date, column_name, rows, nulls
FROM (
    SELECT CAST(file_modification_time AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS rows,
           count(*) - count("match_id") AS "match_id",
           count(*) - count("team_id") AS "team_id",
           count(*) - count("goals") AS "goals",
           count(*) - count("shots") AS "shots",
           count(*) - count("possession") AS "possession",
           count(*) - count("file_modification_time") AS "file_modification_time"
    FROM match_stats
    GROUP BY 1
) UNPIVOT (nulls FOR column_name IN ("match_id", "team_id", "goals", "shots", "possession", "file_modification_time"))
