-- Per account owner and category: completed outflows in the trailing 12 months.
SELECT
  a.cliente_id,
  m.categoria,
  CAST(SUM(-m.importo) AS DECIMAL(28,2)) AS tot_speso,
  COUNT(*) AS num_movimenti
FROM movimenti AS m
JOIN conti AS a ON a.conto_id = m.conto_id
WHERE m.stato = 'COMPLETATO'
  AND m.importo < 0
  AND m.data_operazione >= CAST(DATE '$as_of' - INTERVAL 12 MONTH AS DATE)
GROUP BY a.cliente_id, m.categoria
