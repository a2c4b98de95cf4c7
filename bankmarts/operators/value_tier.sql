-- Each customer's value tier from assets under management.
SELECT
  cliente_id, aum,
  CASE
    WHEN aum >= 500000 THEN 'HIGH_VALUE'
    WHEN aum >= 100000 THEN 'MID_VALUE'
    WHEN aum >= 10000 THEN 'MASS_AFFLUENT'
    ELSE 'MASS'
  END AS value_tier
FROM clienti
