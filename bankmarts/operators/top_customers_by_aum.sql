-- The ten customers with the largest assets, NULL assets last, ties to the smaller id.
SELECT
  cliente_id, nome, cognome, segmento, value_tier, aum,
  engagement_status, churn_risk_reclami, num_reclami_totali
FROM customer_360
ORDER BY aum DESC NULLS LAST, cliente_id
LIMIT 10
