SELECT * FROM clinical_visit
