SELECT max(age_years) AS patient_age FROM ${patient_ages} WHERE patient_id = 1
