-- uses: last_forms, measures_long
WITH doses AS (
    SELECT
        id, day_no, slot, reading,
        max(cell_value) FILTER (measure = 'dipi_mg') AS mg,
        TRY_CAST(trunc(1000 * mg / nullif(max(weight), 0)) AS INTEGER) AS amount,
        TRY_CAST(trunc(max(cell_value) FILTER (measure = 'dipi_given')) AS INTEGER) AS given,
        CASE WHEN amount > 0 THEN 1 WHEN amount <= 0 THEN given END AS mark
    FROM last_forms JOIN measures_long USING (nr)
    GROUP BY id, day_no, slot, reading
)
SELECT
    id, day_no, slot,
    max(amount) FILTER (reading = 'first') AS dipi,
    (sum(mark) > 1)::INTEGER AS dipi_repeat
FROM doses
GROUP BY ALL
