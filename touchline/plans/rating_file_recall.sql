-- rating_file_recall: intervals whose newest version came from the files of November 2025, and what is left of them.
WITH ranked AS (
    SELECT *, file_modification_time >= '2025-11-01 00:00:00+00' AND file_modification_time < '2025-12-01 00:00:00+00' AS faulty
    FROM club_ratings
    WHERE Club IS NOT NULL
),
newest AS (
    SELECT * FROM ranked
    QUALIFY row_number() OVER (
        PARTITION BY Club, "From"
        ORDER BY file_modification_time DESC NULLS LAST, file_name DESC NULLS LAST, "To" DESC NULLS LAST,
                 Elo DESC NULLS LAST, "Rank" DESC NULLS LAST, Level DESC NULLS LAST, Country DESC NULLS LAST
    ) = 1
),
sound AS (
    SELECT * FROM ranked WHERE NOT faulty
    QUALIFY row_number() OVER (
        PARTITION BY Club, "From"
        ORDER BY file_modification_time DESC NULLS LAST, file_name DESC NULLS LAST, "To" DESC NULLS LAST,
                 Elo DESC NULLS LAST, "Rank" DESC NULLS LAST, Level DESC NULLS LAST, Country DESC NULLS LAST
    ) = 1
)
SELECT n.Club, n."From", n.Elo AS faulty_elo, s.Club IS NOT NULL AS restored, s.Elo, s."To", s.file_modification_time
FROM newest n LEFT JOIN sound s ON s.Club = n.Club AND s."From" IS NOT DISTINCT FROM n."From"
WHERE n.faulty
