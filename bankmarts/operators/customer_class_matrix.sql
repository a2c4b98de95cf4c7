-- Customers and assets per combination of value tier, churn risk and engagement.
SELECT
  value_tier, churn_risk_reclami, engagement_status,
  COUNT(*) AS num_clienti,
  CAST(SUM(aum) AS DECIMAL(28,2)) AS aum_totale,
  COUNT(*) FILTER (WHERE stato_cliente = 'CHIUSO') AS num_clienti_chiusi
FROM customer_360
GROUP BY value_tier, churn_risk_reclami, engagement_status
