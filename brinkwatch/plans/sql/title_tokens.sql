-- The tokens of each distinct headline, numbered in order.
WITH titles AS (
    SELECT DISTINCT headline_id, regexp_split_to_array(title, '[[:space:]]+') AS pieces FROM headlines
), stripped AS (
    SELECT headline_id, generate_subscripts(pieces, 1) AS piece_no,
           regexp_replace(unnest(pieces), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token
    FROM titles
)
SELECT headline_id, row_number() OVER (PARTITION BY headline_id ORDER BY piece_no) AS pos, lower(token) AS word,
       regexp_matches(token, '[A-Z]') AND NOT regexp_matches(token, '[a-z]') AS is_capitals
FROM stripped
WHERE token <> ''
