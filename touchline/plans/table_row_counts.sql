-- table_row_counts: expected result in DuckDB SQL over the raw tables.
SELECT 'club_ratings' AS table_name, count(*) AS row_count FROM club_ratings
UNION ALL SELECT 'rating_feed', count(*) FROM rating_feed
UNION ALL SELECT 'match_info', count(*) FROM match_info
UNION ALL SELECT 'match_stats', count(*) FROM match_stats
UNION ALL SELECT 'provider_1_players', count(*) FROM provider_1_players
UNION ALL SELECT 'provider_2_players', count(*) FROM provider_2_players
UNION ALL SELECT 'provider_3_players', count(*) FROM provider_3_players
