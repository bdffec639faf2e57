-- country_level_pivot: expected result in DuckDB SQL over the raw tables.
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
SELECT Country, CAST(year("From") AS INTEGER) AS year,
       avg(Elo) FILTER (WHERE Level = 1) AS level1_avg_elo,
       avg(Elo) FILTER (WHERE Level = 2) AS level2_avg_elo
FROM r WHERE Country IS NOT NULL AND "From" IS NOT NULL AND Elo IS NOT NULL AND Level IN (1, 2)
GROUP BY 1, 2
