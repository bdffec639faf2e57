-- club_latest_rating: expected result in DuckDB SQL over the raw tables.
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
latest AS (
    SELECT Club, Country, Level, Elo, "From", "To"
    FROM (SELECT *, row_number() OVER (PARTITION BY Club ORDER BY "From" DESC) AS rn FROM r WHERE "From" IS NOT NULL)
    WHERE rn = 1
)
SELECT * FROM latest
