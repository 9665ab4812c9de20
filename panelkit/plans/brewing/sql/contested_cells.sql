-- uses: report_lines
SELECT
    brewery_id, report_year, report_month, material,
    count(*) AS n_rows,
    count(DISTINCT [month_current]) AS n_amounts,
    max(month_current) AS max_amount,
    sum(month_current) AS sum_amount
FROM report_lines
GROUP BY brewery_id, report_year, report_month, material
HAVING count(*) >= 2
