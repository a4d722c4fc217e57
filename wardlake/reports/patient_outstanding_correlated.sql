SELECT * FROM ${patient_outstanding}
