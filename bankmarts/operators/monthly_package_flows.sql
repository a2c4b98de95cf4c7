-- Flows and digital share per month number and customer package id.
SELECT
  month(data_operazione) AS mese,
  pacchetto_id,
  COUNT(*) AS num_movimenti,
  COUNT(DISTINCT cliente_id) AS num_clienti_attivi,
  CAST(SUM(CASE WHEN importo > 0 THEN importo ELSE 0 END) AS DECIMAL(28,2)) AS tot_entrate,
  CAST(SUM(CASE WHEN importo < 0 THEN importo ELSE 0 END) AS DECIMAL(28,2)) AS tot_uscite,
  CAST(SUM(importo) AS DECIMAL(28,2)) AS flusso_netto,
  CAST(COUNT(*) FILTER (WHERE canale IN ('APP', 'WEB')) AS DOUBLE) / COUNT(*) AS pct_digitale
FROM enriched_transactions
GROUP BY month(data_operazione), pacchetto_id
