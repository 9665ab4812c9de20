-- The export's columns in their order.
SELECT column_name AS column_label, column_type, row_number() OVER () AS position
FROM (DESCRIBE survey_wide)
