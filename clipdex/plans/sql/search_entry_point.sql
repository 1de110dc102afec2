-- uses: request_answers
SELECT call_id, verb AS call_mode, type_count, answer_count AS document_count, answer
FROM request_answers
WHERE prompt_id IS NULL
