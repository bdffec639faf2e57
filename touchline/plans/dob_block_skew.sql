-- dob_block_skew: expected result in DuckDB SQL over the raw tables.
WITH norm AS (
    SELECT 1 AS provider,
           CASE WHEN regexp_full_match(trim(provider_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(provider_id) AS BIGINT) END AS provider_id,
           player_name, first_name, last_name,
           CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
           gender, country, nickname AS nickname, CASE WHEN regexp_full_match(jersey_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(regexp_extract(jersey_number, '^([+-]?)', 1) ||
                      CASE WHEN regexp_extract(jersey_number, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                           ELSE regexp_extract(jersey_number, '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS jersey_number, nationality AS nationality
    FROM provider_1_players
    UNION ALL
    SELECT 2 AS provider,
           CASE WHEN regexp_full_match(trim(provider_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(provider_id) AS BIGINT) END AS provider_id,
           player_name, first_name, last_name,
           CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
           gender, country, nickname AS nickname, CASE WHEN regexp_full_match(jersey_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(regexp_extract(jersey_number, '^([+-]?)', 1) ||
                      CASE WHEN regexp_extract(jersey_number, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                           ELSE regexp_extract(jersey_number, '^[+-]?([0-9]*)', 1) END AS INTEGER) END AS jersey_number, nationality AS nationality
    FROM provider_2_players
    UNION ALL
    SELECT 3 AS provider,
           CASE WHEN regexp_full_match(trim(provider_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(provider_id) AS BIGINT) END AS provider_id,
           player_name, first_name, last_name,
           CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
           gender, country, CAST(NULL AS VARCHAR) AS nickname, CAST(NULL AS INTEGER) AS jersey_number, CAST(NULL AS VARCHAR) AS nationality
    FROM provider_3_players
)
SELECT date_of_birth AS dob, count(*) AS records,
       CAST(sum(CASE WHEN provider = 1 THEN 1 ELSE 0 END) AS BIGINT) AS p1,
       CAST(sum(CASE WHEN provider = 2 THEN 1 ELSE 0 END) AS BIGINT) AS p2,
       CAST(sum(CASE WHEN provider = 3 THEN 1 ELSE 0 END) AS BIGINT) AS p3,
       CAST(sum(CASE WHEN provider = 1 THEN 1 ELSE 0 END) * sum(CASE WHEN provider = 2 THEN 1 ELSE 0 END)
          + sum(CASE WHEN provider = 1 THEN 1 ELSE 0 END) * sum(CASE WHEN provider = 3 THEN 1 ELSE 0 END)
          + sum(CASE WHEN provider = 2 THEN 1 ELSE 0 END) * sum(CASE WHEN provider = 3 THEN 1 ELSE 0 END) AS BIGINT) AS pairs
FROM norm WHERE date_of_birth IS NOT NULL
GROUP BY date_of_birth
ORDER BY records DESC, dob ASC
LIMIT 20
