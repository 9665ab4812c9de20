-- Every attribute of every case, truncated and under its new name.
-- uses: last_forms
SELECT id, attribute, TRY_CAST(trunc(raw) AS INTEGER) AS attribute_value
FROM last_forms UNPIVOT INCLUDE NULLS (raw FOR attribute IN (
    alter_monate AS age_in_months, geschlecht AS gender, gewicht AS weight, groesse_cm,
    op_art, op_dauer_min, anz_der_umstechungen AS umstechungen,
    dipi_0nein_1ja AS dipidolor_01, haufigkeit_der_dipigabe AS sum_dipigabe,
    indikation_fur_dipi_aber_nicht_erhalten AS indikation_aber_nicht, fa_assistenzarzt,
    fieber, nachblutung, entlassungtag_post_op AS entlassungtag
))
