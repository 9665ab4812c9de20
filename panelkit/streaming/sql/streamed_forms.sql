-- uses: last_forms
SELECT
    id, nr,
    CASE WHEN isfinite(COLUMNS('alter_monate|geschlecht|gewicht'))
        THEN COLUMNS('alter_monate|geschlecht|gewicht') END
FROM last_forms
