-- The cells of wide sheets as long rows, null where a cell holds no finite number.
WITH sheets AS (
    SELECT sheet_id, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM price_sheets
), lines AS (
    SELECT sheet_id, string_split(unnest(texts), ',') AS cells, generate_subscripts(texts, 1) AS line_no FROM sheets
), header AS (
    SELECT sheet_id, ticker, min(column_no) AS column_no
    FROM (SELECT sheet_id, unnest(cells) AS ticker, generate_subscripts(cells, 1) AS column_no
        FROM lines WHERE line_no = 1)
    WHERE column_no > 1
    GROUP BY ALL
), dated AS (
    SELECT sheet_id, cells, TRY_CAST(cells[1] AS DATE) AS date
    FROM lines
    WHERE line_no > 1 AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_id, date ORDER BY line_no DESC) = 1
), numbers AS (
    SELECT sheet_id, date, ticker,
           CASE WHEN regexp_full_match(cells[column_no], '[-+.0-9eE]+')
               THEN TRY_CAST(cells[column_no] AS DOUBLE) END AS cell
    FROM dated JOIN header USING (sheet_id)
)
SELECT sheet_id, date, ticker, CASE WHEN isfinite(cell) THEN cell END AS cell FROM numbers
