-- uses: scores_and_doses
SELECT * EXCLUDE (found_in), if(dipi > 1, 1, dipi)::BIGINT + dipi_repeat AS dipi_boli
FROM scores_and_doses
WHERE found_in <> 'doses'
