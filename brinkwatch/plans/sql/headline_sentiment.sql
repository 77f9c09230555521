-- Each title's lexicon score under the rules for capitals, degree, negation, contrast and punctuation.
WITH context AS (
    SELECT headline_id, pos, kind,
           valence + CASE WHEN is_capitals AND NOT bool_and(is_capitals) OVER title
               THEN 0.733e0 * sign(valence) ELSE 0 END AS v0,
           lag(kind, 1) OVER reading AS kind_1, lag(kind, 2) OVER reading AS kind_2,
           lag(kind, 3) OVER reading AS kind_3,
           min(CASE WHEN word = 'but' THEN pos END) OVER title AS but_pos
    FROM title_tokens LEFT JOIN lexicon ON token = word
    WINDOW title AS (PARTITION BY headline_id), reading AS (PARTITION BY headline_id ORDER BY pos)
), modified AS (
    SELECT headline_id,
           CASE kind_1 WHEN 'booster' THEN v0 + 0.293e0 * sign(v0) WHEN 'dampener' THEN v0 - 0.293e0 * sign(v0)
                WHEN 'negation' THEN v0 * -0.74e0 ELSE v0 END AS v1,
           CASE kind_2 WHEN 'booster' THEN v1 + 0.293e0 * 0.95e0 * sign(v1)
               WHEN 'dampener' THEN v1 - 0.293e0 * 0.95e0 * sign(v1)
                WHEN 'negation' THEN v1 * -0.74e0 ELSE v1 END AS v2,
           CASE kind_3 WHEN 'booster' THEN v2 + 0.293e0 * 0.9e0 * sign(v2)
               WHEN 'dampener' THEN v2 - 0.293e0 * 0.9e0 * sign(v2)
                WHEN 'negation' THEN v2 * -0.74e0 ELSE v2 END AS v3,
           CASE WHEN pos < but_pos THEN 0.5e0 WHEN pos > but_pos THEN 1.5e0 ELSE 1 END AS contrast
    FROM context
    WHERE kind = 'word'
), marks AS (
    SELECT DISTINCT headline_id, len(regexp_extract_all(title, '!')) AS n_exclamations,
           len(regexp_extract_all(title, '\?')) AS n_questions
    FROM headlines
), stressed AS (
    SELECT headline_id, total,
           total + sign(total) * (0.292e0 * least(n_exclamations, 4)
               + CASE WHEN n_questions > 3 THEN 0.96e0 WHEN n_questions > 1 THEN 0.18e0 * n_questions ELSE 0 END) AS s
    FROM marks LEFT JOIN (SELECT headline_id, sum(v3 * contrast) AS total FROM modified GROUP BY ALL)
        USING (headline_id)
)
SELECT headline_id, CASE WHEN abs(total) >= 1e-9 THEN round(s / sqrt(s * s + 15), 4) ELSE 0 END AS sentiment
FROM stressed
