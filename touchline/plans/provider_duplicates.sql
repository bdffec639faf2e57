-- provider_duplicates: expected result in DuckDB SQL over the raw tables.
SELECT provider, provider_id, row_count, versions FROM (
    SELECT 1 AS provider, provider_id, count(*) AS row_count, count(DISTINCT p) AS versions
    FROM (SELECT provider_id, row(provider_id, player_name, first_name, last_name, date_of_birth, gender, country, nickname, jersey_number, nationality) AS p FROM provider_1_players) GROUP BY provider_id
    UNION ALL
    SELECT 2, provider_id, count(*), count(DISTINCT p)
    FROM (SELECT provider_id, row(provider_id, player_name, first_name, last_name, date_of_birth, gender, country, nickname, jersey_number, nationality) AS p FROM provider_2_players) GROUP BY provider_id
    UNION ALL
    SELECT 3, provider_id, count(*), count(DISTINCT p)
    FROM (SELECT provider_id, row(provider_id, player_name, first_name, last_name, date_of_birth, gender, country) AS p FROM provider_3_players) GROUP BY provider_id
) WHERE row_count > 1
