SELECT * FROM visit_vitals WHERE (systolic_bp >= 140 OR diastolic_bp >= 90) AND heart_rate_bpm >= 90
