SELECT 'department_monthly_billing' AS report_name, count(*) AS row_count, 5 AS column_count
    FROM ${department_monthly_billing}
UNION ALL SELECT 'patient_bp_trend', count(*), 6 FROM ${patient_bp_trend}
UNION ALL SELECT 'department_revenue_risk', count(*), 7 FROM ${department_revenue_risk}
UNION ALL SELECT 'patient_utilization', count(*), 7 FROM ${patient_utilization}
UNION ALL SELECT 'procedure_pricing', count(*), 5 FROM ${procedure_pricing}
UNION ALL SELECT 'latest_diagnosis', count(*), 6 FROM ${latest_diagnosis}
UNION ALL SELECT 'top_billed_visits', count(*), 6 FROM ${top_billed_visits}
UNION ALL SELECT 'patient_outstanding', count(*), 5 FROM ${patient_outstanding}
UNION ALL SELECT 'monthly_department_revenue', count(*), 5 FROM ${monthly_department_revenue}
UNION ALL SELECT 'patient_ages', count(*), 3 FROM ${patient_ages}
