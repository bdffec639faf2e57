-- elo_calibration_bins: expected result in DuckDB SQL over the raw tables.
WITH r AS (
    SELECT "Rank", Club, Country, Level, Elo, "From", "To", file_modification_time
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Club, "From"
            ORDER BY file_modification_time DESC NULLS LAST, file_name DESC NULLS LAST, "To" DESC NULLS LAST,
                     Elo DESC NULLS LAST, "Rank" DESC NULLS LAST, Level DESC NULLS LAST, Country DESC NULLS LAST
        ) AS rn
        FROM club_ratings
        WHERE Club IS NOT NULL
    )
    WHERE rn = 1
),
info AS (
    SELECT match_id, home_team, away_team, venue, date, file_modification_time
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY match_id
            ORDER BY file_modification_time DESC NULLS LAST, date DESC NULLS LAST, venue DESC NULLS LAST,
                     home_team DESC NULLS LAST, away_team DESC NULLS LAST
        ) AS rn
        FROM match_info
    )
    WHERE rn = 1
),
stats AS (
    SELECT match_id, team_id, goals, shots, possession, file_modification_time
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY match_id, team_id
            ORDER BY file_modification_time DESC NULLS LAST, goals DESC NULLS LAST, shots DESC NULLS LAST,
                     possession DESC NULLS LAST
        ) AS rn
        FROM match_stats
    )
    WHERE rn = 1
),
clean AS (
    SELECT * FROM info
    WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team
),
results AS (
    SELECT m.match_id, m.date, m.home_team, m.away_team, h.goals AS home_goals, a.goals AS away_goals,
           CASE WHEN h.goals > a.goals THEN 'H' WHEN h.goals < a.goals THEN 'A' ELSE 'D' END AS result
    FROM clean m
    JOIN stats h ON h.match_id = m.match_id AND h.team_id = m.home_team
    JOIN stats a ON a.match_id = m.match_id AND a.team_id = m.away_team
    WHERE h.goals IS NOT NULL AND a.goals IS NOT NULL
),
rated AS (
    SELECT res.*,
        (SELECT arg_max_null(Elo, "From") FROM r WHERE r.Club = res.home_team AND res.date BETWEEN r."From" AND r."To") AS home_elo,
        (SELECT arg_max_null(Elo, "From") FROM r WHERE r.Club = res.away_team AND res.date BETWEEN r."From" AND r."To") AS away_elo
    FROM results res
),
eva AS (
    SELECT match_id, home_elo, away_elo,
           1.0 / (1.0 + pow(10.0, (away_elo - home_elo) / 400.0)) AS expected_home,
           CASE result WHEN 'H' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0.0 END AS actual_home,
           date, home_team, away_team, result
    FROM rated WHERE home_elo IS NOT NULL AND away_elo IS NOT NULL
)
SELECT CAST(least(floor(expected_home * 10), 9) AS INTEGER) AS bin, count(*) AS matches,
       avg(expected_home) AS mean_expected, avg(actual_home) AS mean_actual
FROM eva GROUP BY 1
