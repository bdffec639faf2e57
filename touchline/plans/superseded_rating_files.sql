-- superseded_rating_files: expected result in DuckDB SQL over the raw tables.
WITH ranked AS (
    SELECT file_name, Club IS NOT NULL AND row_number() OVER (
        PARTITION BY Club, "From"
        ORDER BY file_modification_time DESC NULLS LAST, file_name DESC NULLS LAST, "To" DESC NULLS LAST,
                 Elo DESC NULLS LAST, "Rank" DESC NULLS LAST, Level DESC NULLS LAST, Country DESC NULLS LAST
    ) = 1 AS live
    FROM club_ratings
)
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE live) AS live_rows, live_rows = 0 AS superseded
FROM ranked
GROUP BY file_name
