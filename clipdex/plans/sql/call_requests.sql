-- Each call with the option that decides it and that option's terms.
WITH tidy AS (
    SELECT *, [t FOR t IN and_types IF t IS NOT NULL] AS all_of,
              [t FOR t IN or_types IF t IS NOT NULL] AS any_of,
           CASE WHEN index_file NOT IN (SELECT index_file FROM index_lines) THEN 'missing_file'
                WHEN want_stats THEN 'stats'
                WHEN search_type <> '' THEN 'search'
                WHEN len(all_of) > 0 THEN 'and'
                WHEN len(any_of) > 0 THEN 'or'
                ELSE 'prompt' END AS verb
    FROM search_calls
)
SELECT call_id, index_file, verb,
       CASE verb WHEN 'search' THEN [search_type] WHEN 'and' THEN all_of WHEN 'or' THEN any_of
                 ELSE [] END AS wanted,
       []::VARCHAR[] AS unwanted
FROM tidy
