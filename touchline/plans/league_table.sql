-- league_table: expected result in DuckDB SQL over the raw tables.
WITH info AS (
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
app AS (
    SELECT match_id, date, home_team AS team, home_goals AS gf, away_goals AS ga FROM results
    UNION ALL
    SELECT match_id, date, away_team AS team, away_goals AS gf, home_goals AS ga FROM results
),
app_pts AS (
    SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points,
           CAST(CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS INTEGER) AS season
    FROM app
)
SELECT season, team, count(*) AS played,
       CAST(sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS BIGINT) AS won,
       CAST(sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS drawn,
       CAST(sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS BIGINT) AS lost,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(sum(points) AS BIGINT) AS points
FROM app_pts GROUP BY season, team
