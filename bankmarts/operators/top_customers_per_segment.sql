-- Per segment, customers ranked ten or better by assets, NULL assets last, ties kept.
SELECT segmento, cliente_id, posizione, aum, value_tier, engagement_status
FROM (
  SELECT
    segmento, cliente_id, aum, value_tier, engagement_status,
    CAST(RANK() OVER (PARTITION BY segmento ORDER BY aum DESC NULLS LAST) AS BIGINT) AS posizione
  FROM customer_360
) AS ranked
WHERE posizione <= 10
