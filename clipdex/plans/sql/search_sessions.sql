-- uses: request_answers
SELECT prompt_id, call_id, verb, answer_count, answer
FROM request_answers
WHERE prompt_id IS NOT NULL
