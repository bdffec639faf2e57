-- rating_interval_audit: expected result in DuckDB SQL over the raw tables.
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
SELECT Club, "From", "To", next_from,
       CASE WHEN next_from > "To" + 1 THEN 'gap' ELSE 'overlap' END AS kind,
       CAST(CASE WHEN next_from > "To" + 1 THEN next_from - "To" - 1 ELSE "To" - next_from + 1 END AS INTEGER) AS days
FROM (
    SELECT Club, "From", "To", lead("From") OVER (PARTITION BY Club ORDER BY "From") AS next_from
    FROM r WHERE "From" IS NOT NULL AND "To" IS NOT NULL
)
WHERE next_from > "To" + 1 OR next_from <= "To"
