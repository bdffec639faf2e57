-- rating_revisions: expected result in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT Club, "From", Elo, row_number() OVER (
        PARTITION BY Club, "From"
        ORDER BY file_modification_time DESC NULLS LAST, file_name DESC NULLS LAST, "To" DESC NULLS LAST,
                 Elo DESC NULLS LAST, "Rank" DESC NULLS LAST, Level DESC NULLS LAST, Country DESC NULLS LAST
    ) AS version
    FROM club_ratings WHERE Club IS NOT NULL
)
SELECT Club, "From", count(*) AS versions,
       CAST(count(DISTINCT Elo) + max(CASE WHEN Elo IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_elos,
       arg_max_null(Elo, version) AS first_elo, arg_min_null(Elo, version) AS last_elo
FROM v GROUP BY Club, "From"
HAVING count(DISTINCT Elo) + max(CASE WHEN Elo IS NULL THEN 1 ELSE 0 END) > 1
