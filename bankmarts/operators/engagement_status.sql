-- Each customer's last transaction in the window, 12-month count and engagement status.
SELECT
  c.cliente_id,
  t.data_ultimo_movimento,
  t.num_movimenti_12m,
  CASE
    WHEN t.data_ultimo_movimento IS NULL THEN 'DORMANT'
    WHEN t.data_ultimo_movimento < CAST(DATE '$as_of' - INTERVAL 6 MONTH AS DATE) THEN 'INATTIVO'
    WHEN t.num_movimenti_12m >= 50 THEN 'MOLTO_ATTIVO'
    WHEN t.num_movimenti_12m >= 10 THEN 'ATTIVO'
    ELSE 'POCO_ATTIVO'
  END AS engagement_status
FROM clienti AS c
LEFT JOIN transaction_kpis AS t ON t.cliente_id = c.cliente_id
