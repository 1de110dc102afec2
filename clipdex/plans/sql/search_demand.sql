-- uses: searched_terms
SELECT term, count(*) AS requests, count(DISTINCT index_file) AS index_files,
       count(*) FILTER (is_miss) AS misses
FROM searched_terms
GROUP BY ALL
