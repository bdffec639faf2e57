-- player_quality_report: expected result in DuckDB SQL over the raw tables.
SELECT 1 AS provider, 'provider_id' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN provider_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN provider_id IS NOT NULL AND NOT coalesce(regexp_full_match(trim(provider_id), '[+-]?[0-9]+') AND TRY_CAST(trim(provider_id) AS BIGINT) IS NOT NULL, false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_1_players
UNION ALL
SELECT 1 AS provider, 'player_name' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN player_name IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN player_name IS NOT NULL AND regexp_full_match(player_name, '\s*') THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_1_players
UNION ALL
SELECT 1 AS provider, 'date_of_birth' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN date_of_birth IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN date_of_birth IS NOT NULL AND NOT coalesce(regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_of_birth AS DATE) IS NOT NULL, false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_1_players
UNION ALL
SELECT 1 AS provider, 'jersey_number' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN jersey_number IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN jersey_number IS NOT NULL AND NOT coalesce(regexp_full_match(jersey_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_extract(jersey_number, '^([+-]?)', 1) || CASE WHEN regexp_extract(jersey_number, '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(jersey_number, '^[+-]?([0-9]*)', 1) END AS INTEGER) IS NOT NULL, false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_1_players
UNION ALL
SELECT 2 AS provider, 'provider_id' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN provider_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN provider_id IS NOT NULL AND NOT coalesce(regexp_full_match(trim(provider_id), '[+-]?[0-9]+') AND TRY_CAST(trim(provider_id) AS BIGINT) IS NOT NULL, false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_2_players
UNION ALL
SELECT 2 AS provider, 'player_name' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN player_name IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN player_name IS NOT NULL AND regexp_full_match(player_name, '\s*') THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_2_players
UNION ALL
SELECT 2 AS provider, 'date_of_birth' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN date_of_birth IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN date_of_birth IS NOT NULL AND NOT coalesce(regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_of_birth AS DATE) IS NOT NULL, false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_2_players
UNION ALL
SELECT 2 AS provider, 'jersey_number' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN jersey_number IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN jersey_number IS NOT NULL AND NOT coalesce(regexp_full_match(jersey_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_extract(jersey_number, '^([+-]?)', 1) || CASE WHEN regexp_extract(jersey_number, '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(jersey_number, '^[+-]?([0-9]*)', 1) END AS INTEGER) IS NOT NULL, false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_2_players
UNION ALL
SELECT 3 AS provider, 'provider_id' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN provider_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN provider_id IS NOT NULL AND NOT coalesce(regexp_full_match(trim(provider_id), '[+-]?[0-9]+') AND TRY_CAST(trim(provider_id) AS BIGINT) IS NOT NULL, false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_3_players
UNION ALL
SELECT 3 AS provider, 'player_name' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN player_name IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN player_name IS NOT NULL AND regexp_full_match(player_name, '\s*') THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_3_players
UNION ALL
SELECT 3 AS provider, 'date_of_birth' AS field, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN date_of_birth IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(CASE WHEN date_of_birth IS NOT NULL AND NOT coalesce(regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_of_birth AS DATE) IS NOT NULL, false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count
FROM provider_3_players
