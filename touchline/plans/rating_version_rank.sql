-- rating_version_rank: expected result in DuckDB SQL over the raw tables.
SELECT "Rank", Club, Country, Level, Elo, "From", "To", file_modification_time, file_name,
       CAST(row_number() OVER (
           PARTITION BY Club, "From"
           ORDER BY file_modification_time DESC NULLS LAST, file_name DESC NULLS LAST, "To" DESC NULLS LAST,
                    Elo DESC NULLS LAST, "Rank" DESC NULLS LAST, Level DESC NULLS LAST, Country DESC NULLS LAST
       ) AS INTEGER) AS version
FROM club_ratings
WHERE Club IS NOT NULL
