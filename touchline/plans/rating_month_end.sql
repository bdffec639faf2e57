-- rating_month_end: expected result in DuckDB SQL over the raw tables.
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
ends AS (
    SELECT Club, "From", Elo, CAST(last_day(m) AS DATE) AS month_end, "To"
    FROM r, unnest(generate_series(date_trunc('month', "From"), date_trunc('month', "To"), INTERVAL 1 MONTH)) AS t(m)
    WHERE "From" IS NOT NULL AND "To" IS NOT NULL AND "From" <= "To"
)
SELECT Club, month_end, arg_max_null(Elo, "From") AS Elo
FROM ends WHERE month_end BETWEEN "From" AND "To"
GROUP BY Club, month_end
