-- Closed customers whose accounts still had transactions in the trailing 12 months.
SELECT
  c.cliente_id, c.segmento, c.data_apertura AS data_apertura_cliente,
  t.num_movimenti_12m, t.saldo_netto_12m, t.data_ultimo_movimento
FROM clienti AS c
JOIN transaction_kpis AS t ON t.cliente_id = c.cliente_id
WHERE c.stato = 'CHIUSO'
