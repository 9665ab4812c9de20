-- uses: dose_panel, daily_drugs, daily_fluids, score_panel
WITH slots AS (
    SELECT
        id, pain_scale, day_no, slot, kuss, faces, ppmd,
        (CASE WHEN dipi > 1 THEN 1 ELSE dipi END + dipi_repeat)::DOUBLE AS dipi
    FROM score_panel JOIN dose_panel USING (id, day_no, slot)
),
days AS (
    SELECT
        id, pain_scale, day_no,
        min(COLUMNS('^(kuss|faces|ppmd|dipi)$')) AS '\1_min',
        median(COLUMNS('^(kuss|faces|ppmd|dipi)$')) AS '\1_median',
        max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) AS '\1_max',
        coalesce(sum(COLUMNS('^(kuss|faces|ppmd|dipi)$')), 0) AS '\1_sum',
        CASE WHEN count(COLUMNS('^(kuss|faces|ppmd|dipi)$')) = 3
            THEN max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) - min(COLUMNS('^(kuss|faces|ppmd|dipi)$'))
        END AS '\1_range',
        max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) FILTER (slot = 0) AS '\1_time0',
        max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) FILTER (slot = 1) AS '\1_time1',
        max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) FILTER (slot = 2) AS '\1_time2'
    FROM slots
    GROUP BY id, pain_scale, day_no
)
SELECT
    id, pain_scale, day_no,
    TRY_CAST(trunc(COLUMNS('^(kuss|faces|ppmd|dipi)_')) AS INTEGER)::BIGINT,
    least(COLUMNS('metamizol|paracetamol|ibuprofen'), 1)::INTEGER,
    trunc(CASE WHEN infusion > 0 THEN 1 ELSE infusion END)::INTEGER AS infusion,
    greatest(erbrechen, vomex) AS ponv
FROM days JOIN daily_drugs USING (id, day_no) JOIN daily_fluids USING (id, day_no)
