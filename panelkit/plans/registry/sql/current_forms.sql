-- uses: last_forms
SELECT id, nr, n_forms, weight, x4h_faces, awr_novalgin_mg FROM last_forms
