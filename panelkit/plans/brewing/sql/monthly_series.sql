-- uses: report_lines
SELECT
    brewery_id,
    CASE WHEN report_month BETWEEN 1 AND 12 AND report_year >= 1900
        THEN make_date(report_year, report_month, 1) END AS month_start,
    material,
    month_current
FROM report_lines
WHERE material IN ('Malt and malt products', 'Sugar and syrups', 'Hops (dry)')
    AND (report_year < 2014 OR (report_year < 2016 AND report_month <> 12))
