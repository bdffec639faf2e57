-- team_name_audit: expected result in DuckDB SQL over the raw tables.
WITH names AS (
    SELECT DISTINCT source, team_name FROM (
        SELECT 'match_info' AS source, home_team AS team_name FROM match_info
        UNION ALL SELECT 'match_info', away_team FROM match_info
        UNION ALL SELECT 'match_stats', team_id FROM match_stats
    ) WHERE team_name IS NOT NULL
),
clubs AS (SELECT DISTINCT Club FROM club_ratings WHERE Club IS NOT NULL),
folded AS (SELECT lower(trim(Club)) AS f, count(*) AS n, min(Club) AS club FROM clubs GROUP BY 1)
SELECT n.source, n.team_name, CASE WHEN f.n = 1 THEN f.club END AS candidate_club
FROM names n LEFT JOIN folded f ON lower(trim(n.team_name)) = f.f
WHERE n.team_name NOT IN (SELECT Club FROM clubs)
