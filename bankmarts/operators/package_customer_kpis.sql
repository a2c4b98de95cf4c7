-- Per package id held by some customer: customer base, assets, income, score and subscription dates.
SELECT
  pacchetto_id,
  COUNT(*) AS num_clienti_totali,
  COUNT(*) FILTER (WHERE stato <> 'CHIUSO') AS num_clienti_attivi,
  COUNT(*) FILTER (WHERE stato = 'CHIUSO') AS num_clienti_churned,
  CAST(SUM(aum) AS DECIMAL(28,2)) AS aum_totale,
  CAST(SUM(aum) AS DOUBLE) / NULLIF(COUNT(aum), 0) AS aum_medio,
  CAST(SUM(reddito_annuo) AS DECIMAL(28,2)) AS reddito_totale,
  AVG(score_credito) AS score_medio,
  MIN(data_apertura) AS data_prima_sottoscrizione,
  MAX(data_apertura) AS data_ultima_sottoscrizione
FROM clienti
WHERE pacchetto_id IS NOT NULL
GROUP BY pacchetto_id
