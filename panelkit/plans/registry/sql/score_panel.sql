-- uses: last_forms, measures_long
WITH cells AS (
    SELECT id, measures_long.* FROM last_forms JOIN measures_long USING (nr)
),
scales AS (
    SELECT
        id,
        CASE WHEN count_if(measure = 'kuss') > count_if(measure = 'faces')
            THEN 'KUSS' ELSE 'FACES' END AS pain_scale
    FROM (SELECT DISTINCT id, measure, cell_value FROM cells)
    GROUP BY id
),
slots AS (
    SELECT
        id, day_no, slot, pain_scale,
        max(cell_value) FILTER (measure = 'kuss' AND reading = 'first') AS kuss,
        max(cell_value) FILTER (measure = 'kuss' AND reading = 'second') - kuss AS kuss_repeat,
        max(cell_value) FILTER (measure = 'faces' AND reading = 'first') AS faces,
        max(cell_value) FILTER (measure = 'faces' AND reading = 'second') - faces AS faces_repeat,
        max(cell_value) FILTER (measure = 'ppmd') AS ppmd
    FROM cells JOIN scales USING (id)
    GROUP BY id, day_no, slot, pain_scale
)
SELECT
    id, day_no, slot, pain_scale,
    CASE WHEN count(COLUMNS('kuss|faces|ppmd')) OVER (PARTITION BY pain_scale) > 10
        THEN COLUMNS('kuss|faces|ppmd') END
FROM slots
