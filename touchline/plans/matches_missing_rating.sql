-- matches_missing_rating: expected result in DuckDB SQL over the raw tables.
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
clean AS (
    SELECT * FROM info
    WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team
)
SELECT match_id, home_rated, away_rated FROM (
    SELECT m.match_id,
           EXISTS (SELECT 1 FROM r WHERE r.Club = m.home_team AND m.date BETWEEN r."From" AND r."To") AS home_rated,
           EXISTS (SELECT 1 FROM r WHERE r.Club = m.away_team AND m.date BETWEEN r."From" AND r."To") AS away_rated
    FROM clean m
) WHERE NOT home_rated OR NOT away_rated
