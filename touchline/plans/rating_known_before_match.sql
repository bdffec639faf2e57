-- rating_known_before_match: expected result in DuckDB SQL over the raw tables.
WITH info AS (
    SELECT match_id, home_team, away_team, date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY match_id
            ORDER BY file_modification_time DESC NULLS LAST, date DESC NULLS LAST, venue DESC NULLS LAST,
                     home_team DESC NULLS LAST, away_team DESC NULLS LAST
        ) AS rn
        FROM match_info
    )
    WHERE rn = 1
), days AS (
    SELECT home_team AS team, date FROM info UNION SELECT away_team, date FROM info
), known AS (
    SELECT team, date, Elo, file_modification_time AS known_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY team, date
            ORDER BY "From" DESC, file_modification_time DESC, file_name DESC NULLS LAST, "To" DESC NULLS LAST,
                     Elo DESC NULLS LAST, "Rank" DESC NULLS LAST, Level DESC NULLS LAST, Country DESC NULLS LAST
        ) AS rn
        FROM days JOIN club_ratings ON Club = team AND "From" <= date
            AND file_modification_time < date::TIMESTAMP AT TIME ZONE 'UTC'
    )
    WHERE rn = 1
)
SELECT match_id, i.date, home_team, h.Elo AS home_elo, h.known_at AS home_known_at,
       away_team, a.Elo AS away_elo, a.known_at AS away_known_at
FROM info i
LEFT JOIN known h ON h.team = home_team AND h.date = i.date
LEFT JOIN known a ON a.team = away_team AND a.date = i.date
