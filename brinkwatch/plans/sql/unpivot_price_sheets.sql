-- Wide sheets as long rows with their gaps filled.
WITH carried AS (
    SELECT sheet_id, date, ticker,
           last_value(cell IGNORE NULLS) OVER (PARTITION BY sheet_id, ticker ORDER BY date) AS price
    FROM sheet_cells
)
SELECT * FROM carried
QUALIFY count(price) OVER (PARTITION BY sheet_id, date) > 0
