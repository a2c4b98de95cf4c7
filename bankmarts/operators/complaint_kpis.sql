-- Per complaining customer: counts by status, priority and outcome, refunds and satisfaction.
SELECT
  cliente_id,
  COUNT(*) AS num_reclami_totali,
  COUNT(*) FILTER (WHERE stato = 'APERTO') AS num_reclami_aperti,
  COUNT(*) FILTER (WHERE stato = 'IN_LAVORAZIONE') AS num_reclami_in_lavorazione,
  COUNT(*) FILTER (WHERE stato = 'CHIUSO') AS num_reclami_chiusi,
  COUNT(*) FILTER (WHERE priorita IN ('ALTA', 'URGENTE')) AS num_reclami_priorita_alta,
  COUNT(*) FILTER (WHERE esito = 'ACCETTATO') AS num_accolti,
  COUNT(*) FILTER (WHERE esito = 'RIFIUTATO') AS num_rifiutati,
  CAST(SUM(COALESCE(rimborso_importo, 0)) AS DECIMAL(28,2)) AS tot_rimborsi,
  AVG(soddisfazione) AS soddisfazione_media,
  MAX(data_apertura) AS data_ultimo_reclamo
FROM reclami
GROUP BY cliente_id
