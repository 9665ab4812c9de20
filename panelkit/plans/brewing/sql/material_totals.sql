-- uses: report_lines
SELECT material, coalesce(sum(month_current), 0) AS total, rank() OVER (ORDER BY total DESC) place
FROM report_lines
GROUP BY material
