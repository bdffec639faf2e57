-- match_summary: expected result in DuckDB SQL over the raw tables.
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
)
SELECT m.venue, m.date, m.home_team, hr.Elo AS home_elo, hs.goals AS home_goals, hs.shots AS home_shots,
       hs.possession AS home_possession, m.away_team, ar.Elo AS away_elo, aws.goals AS away_goals,
       aws.shots AS away_shots, aws.possession AS away_possession
FROM match_info m
LEFT JOIN r hr ON hr.Club = m.home_team AND m.date BETWEEN hr."From" AND hr."To"
LEFT JOIN r ar ON ar.Club = m.away_team AND m.date BETWEEN ar."From" AND ar."To"
LEFT JOIN match_stats hs ON hs.match_id = m.match_id AND hs.team_id = m.home_team
LEFT JOIN match_stats aws ON aws.match_id = m.match_id AND aws.team_id = m.away_team
