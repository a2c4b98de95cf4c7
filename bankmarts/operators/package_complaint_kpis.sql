-- Per package id held by some customer: its customers' complaints, all history.
SELECT
  c.pacchetto_id,
  COUNT(r.reclamo_id) AS num_reclami,
  COUNT(*) FILTER (WHERE r.priorita IN ('ALTA', 'URGENTE')) AS num_reclami_critici,
  CAST(COALESCE(SUM(COALESCE(r.rimborso_importo, 0)), 0) AS DECIMAL(28,2)) AS tot_rimborsi_erogati,
  AVG(r.soddisfazione) AS soddisfazione_media,
  CAST(COUNT(*) FILTER (WHERE r.esito = 'ACCETTATO') AS DOUBLE)
    / NULLIF(COUNT(*) FILTER (WHERE r.stato = 'CHIUSO'), 0) AS tasso_accoglimento
FROM clienti AS c
LEFT JOIN reclami AS r ON r.cliente_id = c.cliente_id
WHERE c.pacchetto_id IS NOT NULL
GROUP BY c.pacchetto_id
