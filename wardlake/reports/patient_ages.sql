-- Dates read as the number yyyymmdd differ by 10000 for each completed year.
SELECT patient_id, mrn,
    if(date_of_birth <= DATE '2026-02-28', (20260228 - strftime(date_of_birth, '%Y%m%d')::INT) // 10000, NULL)
        AS age_years
FROM patient
