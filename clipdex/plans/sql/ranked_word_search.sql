-- uses: query_words, note_words, word_boolean_search
WITH lengths AS (
    SELECT note_id, count(*) / avg(count(*)) OVER () AS relative_length, count(*) OVER () AS notes
    FROM note_words
    GROUP BY note_id
), counts AS (
    SELECT word, note_id, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM note_words
    GROUP BY word, note_id
), scored AS (
    SELECT query_id, note_id,
           sum(ln(1 + (notes - df + 0.5) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM (SELECT DISTINCT query_id, unnest(wanted) AS word FROM query_words)
    JOIN counts USING (word)
    JOIN lengths USING (note_id)
    JOIN word_boolean_search USING (query_id, note_id)
    GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, note_id)::INT
           AS place,
       note_id, score
FROM scored
QUALIFY place <= 10
