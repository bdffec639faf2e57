-- head_to_head: expected result in DuckDB SQL over the raw tables.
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
)
SELECT team_a, team_b, count(*) AS matches,
       CAST(sum(CASE WHEN ga > gb THEN 1 ELSE 0 END) AS BIGINT) AS wins_a,
       CAST(sum(CASE WHEN ga < gb THEN 1 ELSE 0 END) AS BIGINT) AS wins_b,
       CAST(sum(CASE WHEN ga = gb THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       CAST(sum(ga) AS BIGINT) AS goals_a, CAST(sum(gb) AS BIGINT) AS goals_b
FROM (
    SELECT CASE WHEN home_team < away_team THEN home_team ELSE away_team END AS team_a,
           CASE WHEN home_team < away_team THEN away_team ELSE home_team END AS team_b,
           CASE WHEN home_team < away_team THEN home_goals ELSE away_goals END AS ga,
           CASE WHEN home_team < away_team THEN away_goals ELSE home_goals END AS gb
    FROM results
)
GROUP BY team_a, team_b
