-- match_stats_orphans: expected result in DuckDB SQL over the raw tables.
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
)
SELECT s.match_id, s.team_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM match_info mi WHERE mi.match_id = s.match_id) THEN 'no_match' ELSE 'no_team' END AS reason
FROM stats s LEFT JOIN info i ON i.match_id = s.match_id
WHERE NOT EXISTS (SELECT 1 FROM match_info mi WHERE mi.match_id = s.match_id)
   OR NOT coalesce(s.team_id = i.home_team OR s.team_id = i.away_team, false)
