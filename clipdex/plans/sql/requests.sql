-- All calls, and all prompt commands that are answered. Only the latter have a prompt_id.
-- uses: call_requests, parse_commands
WITH typed AS (
    SELECT *, min(prompt_id) FILTER (verb = 'quit') OVER (PARTITION BY call_id) AS quit_id
    FROM parse_commands
    JOIN (SELECT DISTINCT prompt_id, call_id FROM prompt_lines) USING (prompt_id)
)
SELECT prompt_id, call_id, index_file, typed.verb,
       include_types AS wanted, exclude_types AS unwanted
FROM typed JOIN call_requests c USING (call_id)
WHERE c.verb = 'prompt' AND typed.verb <> 'blank' AND (quit_id IS NULL OR prompt_id < quit_id)
UNION ALL SELECT NULL, * FROM call_requests
