-- Each case's last form, with the whole kilograms and the numbers that came as text.
SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(x4h_faces, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(x4h_faces AS DOUBLE) END AS x4h_faces,
        CASE WHEN regexp_full_match(awr_novalgin_mg, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(awr_novalgin_mg AS DOUBLE) END AS awr_novalgin_mg
    ),
    count(*) OVER (PARTITION BY id) AS n_forms,
    TRY_CAST(trunc(gewicht) AS INTEGER) AS weight
FROM (
    SELECT coalesce(pseudonym, 'NA') || '::' || coalesce(datum::VARCHAR, 'NA') AS id, *
    FROM survey_wide
)
QUALIFY nr = max(nr) OVER (PARTITION BY id)
