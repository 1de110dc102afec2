-- uses: labelled_detections
WITH bands AS (
    SELECT feed, least(floor(confidence * 20), 19)::INT AS band, count(*) AS labelled,
           count(*) FILTER (label) AS correct
    FROM labelled_detections
    WHERE label IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT feed, low.band AS low, high.band AS high, sum(b.correct) / sum(b.labelled) AS share
    FROM bands low JOIN bands high USING (feed) JOIN bands b USING (feed)
    WHERE b.band BETWEEN low.band AND high.band
    GROUP BY ALL
)
SELECT feed, band, labelled, correct, min(best) AS probability
FROM (
    SELECT feed, band, labelled, correct, high, max(share) AS best
    FROM bands JOIN spans USING (feed)
    WHERE band BETWEEN low AND high
    GROUP BY ALL
)
GROUP BY ALL
