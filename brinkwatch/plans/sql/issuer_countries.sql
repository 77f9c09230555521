-- Issuers with defaults for a missing country or sector.
SELECT ticker, coalesce(country, 'IN') AS country, coalesce(sector, 'unknown') AS sector
FROM issuers
