-- club_peak_rating: expected result in DuckDB SQL over the raw tables.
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
SELECT r.Club, p.peak_elo, min(r."From") AS peak_from
FROM r JOIN (SELECT Club, max(Elo) AS peak_elo FROM r WHERE Elo IS NOT NULL GROUP BY Club) p
  ON r.Club = p.Club AND r.Elo = p.peak_elo
GROUP BY r.Club, p.peak_elo
