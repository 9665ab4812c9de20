-- uses: fluid_days
WITH extremes AS (
    SELECT
        *,
        min(COLUMNS('trinkmenge|infusion')) OVER () AS '\0_low',
        max(COLUMNS('trinkmenge|infusion')) OVER () AS '\0_high',
        min(COLUMNS('trinkmenge|infusion')) OVER (PARTITION BY day_no) AS '\0_day_low',
        max(COLUMNS('trinkmenge|infusion')) OVER (PARTITION BY day_no) AS '\0_day_high'
    FROM fluid_days
)
SELECT
    case_id, day_no,
    (trinkmenge - trinkmenge_low) / nullif(trinkmenge_high - trinkmenge_low, 0) trinkmenge_scaled,
    (infusion - infusion_low) / nullif(infusion_high - infusion_low, 0) AS infusion_scaled,
    (trinkmenge - trinkmenge_day_low) / nullif(trinkmenge_day_high - trinkmenge_day_low, 0)
        AS trinkmenge_in_day,
    (infusion - infusion_day_low) / nullif(infusion_day_high - infusion_day_low, 0)
        AS infusion_in_day
FROM extremes
