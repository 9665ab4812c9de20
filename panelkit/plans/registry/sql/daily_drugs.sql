-- uses: last_forms
WITH sources AS (
    SELECT
        id, weight,
        greatest(awr_metamizol_mg, awr_novalgin_mg, novalgin_perioperativ_ja1) AS m0a,
        op_tag_station_novalgin_mg AS m0b,
        greatest(novalgin_tag_1_mg, x1_tag_novalgin_mg) AS m1,
        x2_tag_novalgin_mg AS m2,
        op_tag_paractamol_mg AS p0, x1_tag_paracetamol_mg AS p1, x2_tag_paracetamol_mg AS p2,
        op_tag_ibu_mg AS i0, x1_tag_ibu_mg AS i1, x2_tag_ibu_mg AS i2
    FROM last_forms
),
doses AS (
    SELECT id, source, coalesce(TRY_CAST(trunc(mg / nullif(weight, 0)) AS INTEGER), 0) AS per_kg
    FROM sources UNPIVOT INCLUDE NULLS (mg FOR source IN (COLUMNS(* EXCLUDE (id, weight))))
)
SELECT
    id,
    source[2]::INTEGER AS day_no,
    sum(per_kg) FILTER (source[1] = 'm')::BIGINT AS metamizol,
    sum(per_kg) FILTER (source[1] = 'p')::BIGINT AS paracetamol,
    sum(per_kg) FILTER (source[1] = 'i')::BIGINT AS ibuprofen
FROM doses
GROUP BY ALL
