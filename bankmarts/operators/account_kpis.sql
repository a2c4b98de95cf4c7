-- Per customer found in conti: accounts, active accounts, balances, opening dates and tenure.
SELECT
  cliente_id,
  COUNT(*) AS num_conti,
  COUNT(*) FILTER (WHERE stato = 'ATTIVO') AS num_conti_attivi,
  CAST(SUM(saldo) AS DECIMAL(28,2)) AS saldo_totale,
  CAST(SUM(fido_accordato) AS DECIMAL(28,2)) AS fido_totale,
  MIN(data_apertura) AS data_primo_conto,
  MAX(data_apertura) AS data_ultimo_conto,
  CAST(year(DATE '$as_of') - year(MIN(data_apertura)) AS BIGINT) AS anni_anzianita
FROM conti
GROUP BY cliente_id
