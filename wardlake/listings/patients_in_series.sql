SELECT patient_id, mrn FROM patient WHERE upper(strip_accents(mrn)) LIKE 'RE-%'
