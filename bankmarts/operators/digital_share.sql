-- Share of app and web transactions per month number and segment.
SELECT
  month(data_operazione) AS mese,
  segmento,
  COUNT(*) AS num_movimenti,
  COUNT(*) FILTER (WHERE canale IN ('APP', 'WEB')) AS num_digitali,
  CAST(COUNT(*) FILTER (WHERE canale IN ('APP', 'WEB')) AS DOUBLE) / COUNT(*) AS pct_digitale
FROM enriched_transactions
GROUP BY month(data_operazione), segmento
