SELECT * FROM invoice WHERE upper(strip_accents(invoice_status)) IS DISTINCT FROM 'VOID'
