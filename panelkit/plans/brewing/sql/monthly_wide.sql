-- uses: monthly_series
SELECT
    brewery_id, month_start,
    sum(month_current) FILTER (material LIKE 'Malt%') AS malt_and_malt_products,
    sum(month_current) FILTER (material LIKE 'Sugar%') AS sugar_and_syrups,
    sum(month_current) FILTER (material LIKE 'Hops%') AS hops_dry
FROM monthly_series
WHERE month_start IS NOT NULL
GROUP BY ALL
