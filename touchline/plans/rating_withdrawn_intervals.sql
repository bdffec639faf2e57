-- rating_withdrawn_intervals: expected result in DuckDB SQL over the raw tables.
WITH rows AS (SELECT * FROM club_ratings WHERE Club IS NOT NULL),
r AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (
        PARTITION BY Club, "From"
        ORDER BY file_modification_time DESC NULLS LAST, file_name DESC NULLS LAST, "To" DESC NULLS LAST,
                 Elo DESC NULLS LAST, "Rank" DESC NULLS LAST, Level DESC NULLS LAST, Country DESC NULLS LAST
    ) = 1
),
newest AS (
    SELECT Club, file_name FROM rows
    QUALIFY row_number() OVER (
        PARTITION BY Club ORDER BY file_modification_time DESC NULLS LAST, file_name DESC NULLS LAST
    ) = 1
)
SELECT r.Club, r."From", r."To", r.Elo, r.file_modification_time AS last_seen, newest.file_name AS newest_file
FROM r JOIN newest USING (Club)
WHERE NOT EXISTS (
    SELECT 1 FROM rows
    WHERE rows.Club = r.Club AND rows."From" IS NOT DISTINCT FROM r."From"
      AND rows.file_name IS NOT DISTINCT FROM newest.file_name
)
