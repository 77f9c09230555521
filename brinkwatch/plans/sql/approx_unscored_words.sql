-- Tokens outside the lexicon that at least one in a hundred negative headlines holds.
WITH negative AS (
    SELECT headline_id, count(*) OVER () AS n_total
    FROM (SELECT DISTINCT headline_id FROM clean_headlines WHERE sentiment < -0.2e0)
)
SELECT word AS token, count(DISTINCT headline_id) AS n_headlines, n_total
FROM title_tokens JOIN negative USING (headline_id)
WHERE word NOT IN (SELECT token FROM lexicon)
GROUP BY word, n_total
HAVING 100 * n_headlines >= n_total
