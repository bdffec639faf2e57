-- feed_fetch_health: expected result in DuckDB SQL over the raw tables.
SELECT club_key,
       count(*) AS requests,
       CAST(sum(CASE WHEN status = 200 AND body IS NOT NULL AND body <> '' THEN 1 ELSE 0 END) AS BIGINT) AS successes,
       CAST(sum(CASE WHEN status BETWEEN 400 AND 499 THEN 1 ELSE 0 END) AS BIGINT) AS client_errors,
       CAST(sum(CASE WHEN status >= 500 THEN 1 ELSE 0 END) AS BIGINT) AS server_errors,
       CAST(sum(CASE WHEN status = 200 AND (body IS NULL OR body = '') THEN 1 ELSE 0 END) AS BIGINT) AS empty_bodies,
       CAST(sum(CASE WHEN status <> 200 AND status < 400 THEN 1 ELSE 0 END) AS BIGINT) AS other,
       max(CASE WHEN status = 200 AND body IS NOT NULL AND body <> '' THEN requested_at END) AS last_success_at,
       arg_max_null(status, (requested_at, fetch_id)) AS last_status
FROM rating_feed
GROUP BY club_key
