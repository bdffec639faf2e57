-- match_fixture_history: expected result in DuckDB SQL over the raw tables.
WITH landings AS (
    SELECT * FROM match_info
    QUALIFY row_number() OVER (
        PARTITION BY match_id, file_modification_time
        ORDER BY date DESC NULLS LAST, venue DESC NULLS LAST, home_team DESC NULLS LAST, away_team DESC NULLS LAST
    ) = 1
),
marked AS (
    SELECT *, row_number() OVER w = 1
        OR date IS DISTINCT FROM lag(date) OVER w OR venue IS DISTINCT FROM lag(venue) OVER w
        OR home_team IS DISTINCT FROM lag(home_team) OVER w OR away_team IS DISTINCT FROM lag(away_team) OVER w AS changed
    FROM landings
    WINDOW w AS (PARTITION BY match_id ORDER BY file_modification_time NULLS FIRST)
)
SELECT match_id, row_number() OVER v AS version, home_team, away_team, venue, date,
       file_modification_time AS valid_from, lead(file_modification_time) OVER v AS valid_to
FROM marked WHERE changed
WINDOW v AS (PARTITION BY match_id ORDER BY file_modification_time NULLS FIRST)
