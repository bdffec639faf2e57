-- team_shot_conversion: expected result in DuckDB SQL over the raw tables.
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
)
SELECT season, team, CAST(sum(shots) AS BIGINT) AS shots, CAST(sum(goals) AS BIGINT) AS goals,
       CASE WHEN sum(shots) <> 0 THEN sum(goals) / sum(shots) END AS conversion
FROM (
    SELECT CAST(CASE WHEN month(m.date) >= 7 THEN year(m.date) ELSE year(m.date) - 1 END AS INTEGER) AS season,
           s.team_id AS team, s.shots, s.goals
    FROM (SELECT match_id, date, home_team AS team FROM clean UNION ALL SELECT match_id, date, away_team FROM clean) m
    JOIN stats s ON s.match_id = m.match_id AND s.team_id = m.team
)
GROUP BY season, team
