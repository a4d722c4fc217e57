SELECT * FROM ${invoice_balances} WHERE balance >= 1 AND balance <= 200
