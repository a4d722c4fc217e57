SELECT department_id, provider_id, count(*) AS n_visits FROM clinical_visit GROUP BY ALL
