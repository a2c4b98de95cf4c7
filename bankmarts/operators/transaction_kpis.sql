-- Per account owner: trailing 12-month transactions of any status, no upper date bound.
SELECT
  a.cliente_id,
  COUNT(*) AS num_movimenti_12m,
  CAST(SUM(CASE WHEN m.importo > 0 THEN m.importo ELSE 0 END) AS DECIMAL(28,2)) AS tot_entrate_12m,
  CAST(SUM(CASE WHEN m.importo < 0 THEN m.importo ELSE 0 END) AS DECIMAL(28,2)) AS tot_uscite_12m,
  CAST(SUM(m.importo) AS DECIMAL(28,2)) AS saldo_netto_12m,
  CAST(SUM(m.importo) AS DOUBLE) / NULLIF(COUNT(m.importo), 0) AS importo_medio,
  COUNT(*) FILTER (WHERE m.tipo_operazione = 'ACCREDITO_STIPENDIO') AS num_stipendi,
  CAST(SUM(CASE WHEN m.tipo_operazione = 'ACCREDITO_STIPENDIO' THEN m.importo ELSE 0 END) AS DECIMAL(28,2)) AS tot_stipendi,
  COUNT(*) FILTER (WHERE m.tipo_operazione = 'PAGAMENTO_CARTA') AS num_pag_carta,
  COUNT(*) FILTER (WHERE m.categoria = 'INVESTMENT') AS num_investimenti,
  CAST(SUM(CASE WHEN m.categoria = 'INVESTMENT' THEN -m.importo ELSE 0 END) AS DECIMAL(28,2)) AS tot_investimenti,
  MAX(m.data_operazione) AS data_ultimo_movimento
FROM movimenti AS m
JOIN conti AS a ON a.conto_id = m.conto_id
WHERE m.data_operazione >= CAST(DATE '$as_of' - INTERVAL 12 MONTH AS DATE)
GROUP BY a.cliente_id
