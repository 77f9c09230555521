-- The records with a value in every usable indicator response.
WITH responses AS (
    SELECT DISTINCT response_id, country, indicator_code, pulled_at,
           CASE WHEN json_valid(payload) THEN payload END AS body
    FROM macro_responses
    WHERE http_status < 400
), records AS (
    SELECT * EXCLUDE (body), unnest(json_extract(body, '$[1][*]')) AS record FROM responses
)
SELECT response_id, country, pulled_at,
       CASE indicator_code WHEN 'NY.GDP.MKTP.KD.ZG' THEN 'gdp_growth'
           WHEN 'FP.CPI.TOTL.ZG' THEN 'inflation' END AS indicator,
       TRY_CAST(record ->> 'date' AS INTEGER) AS year,
       TRY_CAST(record ->> 'value' AS DOUBLE) AS value
FROM records
WHERE json_type(record) <> 'OBJECT' OR json_type(record, '$.value') <> 'NULL'
QUALIFY bool_and(coalesce(
    json_type(record, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND regexp_full_match(record ->> 'date', '[0-9]{4}'),
    false
)) OVER (PARTITION BY response_id)
