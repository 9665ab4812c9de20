-- The report lines, with null for what is not a finite number.
SELECT
    brewery_id, report_year, report_month, material,
    CASE WHEN isfinite(COLUMNS('^month_')) THEN COLUMNS('^month_') END
FROM brewing_materials
