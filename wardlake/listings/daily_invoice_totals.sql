SELECT issued_at::DATE AS issue_day, sum(total_amount) AS billed, sum(paid_amount) AS paid FROM invoice GROUP BY ALL
