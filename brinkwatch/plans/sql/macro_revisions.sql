-- The first figure of each year and every pull that changed it.
SELECT *, lag(figure) OVER (PARTITION BY country, indicator, year ORDER BY pulled_at, response_id) AS previous_figure
FROM macro_figures
QUALIFY previous_figure IS NULL OR abs(figure - previous_figure) > 1e-9
