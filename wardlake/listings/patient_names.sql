SELECT patient_id, patient_name FROM ${patient_labels}
