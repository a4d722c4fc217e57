SELECT patient_id, mrn, first_name || ' ' || last_name AS patient_name FROM patient
