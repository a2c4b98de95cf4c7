-- Open high- and mid-value customers who are dormant, inactive or complain often.
SELECT
  cliente_id, segmento, aum, value_tier, engagement_status, churn_risk_reclami,
  num_reclami_totali, data_ultimo_movimento
FROM customer_360
WHERE value_tier IN ('HIGH_VALUE', 'MID_VALUE')
  AND (stato_cliente IS NULL OR stato_cliente <> 'CHIUSO')
  AND (engagement_status IN ('DORMANT', 'INATTIVO') OR churn_risk_reclami IN ('HIGH', 'MEDIUM'))
