-- A window without an order counts the rows as they are stored.
SELECT 'confirmed' AS feed, row_number() OVER () - 1 AS position, line_id FROM confirmed_wide
UNION ALL
SELECT 'deaths', row_number() OVER () - 1, line_id FROM deaths_wide
UNION ALL
SELECT 'recovered', row_number() OVER () - 1, line_id FROM recovered_wide
