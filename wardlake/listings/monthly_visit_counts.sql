SELECT visit_month, count(*) AS n_visits FROM ${visit_months} GROUP BY ALL
