-- club_level_history: expected result in DuckDB SQL over the raw tables.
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
SELECT Club, Level, min("From") AS span_from, arg_max_null("To", "From") AS span_to, count(*) AS intervals
FROM (
    SELECT *, sum(chg) OVER (PARTITION BY Club ORDER BY "From" ROWS UNBOUNDED PRECEDING) AS span
    FROM (
        SELECT Club, Level, "From", "To",
               CASE WHEN lag(Level) OVER (PARTITION BY Club ORDER BY "From") = Level THEN 0 ELSE 1 END AS chg
        FROM r WHERE "From" IS NOT NULL AND Level IS NOT NULL
    )
)
GROUP BY Club, Level, span
