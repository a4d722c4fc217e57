SELECT * FROM ${payer_summary}
