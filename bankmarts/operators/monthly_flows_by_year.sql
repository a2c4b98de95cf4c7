-- Flows, type mix and channel mix per calendar year, month and segment.
SELECT
  year(data_operazione) AS anno,
  month(data_operazione) AS mese,
  segmento,
  COUNT(*) AS num_movimenti,
  COUNT(DISTINCT cliente_id) AS num_clienti_attivi,
  CAST(SUM(CASE WHEN importo > 0 THEN importo ELSE 0 END) AS DECIMAL(28,2)) AS tot_entrate,
  CAST(SUM(CASE WHEN importo < 0 THEN importo ELSE 0 END) AS DECIMAL(28,2)) AS tot_uscite,
  CAST(SUM(importo) AS DECIMAL(28,2)) AS flusso_netto,
  CAST(SUM(importo) AS DOUBLE) / NULLIF(COUNT(importo), 0) AS importo_medio,
  CAST(SUM(abs(importo)) AS DOUBLE) / NULLIF(COUNT(importo), 0) AS valore_assoluto_medio,
  COUNT(*) FILTER (WHERE tipo_operazione = 'ACCREDITO_STIPENDIO') AS num_stipendi,
  COUNT(*) FILTER (WHERE tipo_operazione = 'PAGAMENTO_CARTA') AS num_pag_carta,
  COUNT(*) FILTER (WHERE tipo_operazione = 'BONIFICO_IN') AS num_bonifici_in,
  COUNT(*) FILTER (WHERE tipo_operazione = 'BONIFICO_OUT') AS num_bonifici_out,
  COUNT(*) FILTER (WHERE tipo_operazione = 'PRELIEVO') AS num_prelievi,
  COUNT(*) FILTER (WHERE canale = 'APP') AS num_ops_app,
  COUNT(*) FILTER (WHERE canale = 'WEB') AS num_ops_web,
  COUNT(*) FILTER (WHERE canale = 'POS') AS num_ops_pos,
  COUNT(*) FILTER (WHERE canale = 'ATM') AS num_ops_atm,
  COUNT(*) FILTER (WHERE canale = 'FILIALE') AS num_ops_filiale,
  CAST(COUNT(*) FILTER (WHERE canale IN ('APP', 'WEB')) AS DOUBLE) / COUNT(*) AS pct_digitale
FROM enriched_transactions
GROUP BY year(data_operazione), month(data_operazione), segmento
