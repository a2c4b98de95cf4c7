WITH snapshots AS (
    SELECT DISTINCT conto_id, data_saldo, saldo FROM saldi_conti
    WHERE saldo IS NOT NULL AND data_saldo <= DATE '2024-12-31'
), moved AS (
    SELECT conto_id, data_operazione, sum(importo) AS netto
    FROM (SELECT DISTINCT movimento_id, conto_id, data_operazione, importo FROM movimenti WHERE stato = 'COMPLETATO')
    GROUP BY ALL
), days AS (
    SELECT conto_id, fido_accordato, unnest(generate_series(first, DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM conti JOIN (SELECT conto_id, min(data_saldo) AS first FROM snapshots GROUP BY conto_id) USING (conto_id)
), latest AS (
    SELECT d.*, s.data_saldo, s.saldo
    FROM days d ASOF JOIN snapshots s ON d.conto_id = s.conto_id AND d.day >= s.data_saldo
), balances AS (
    SELECT l.conto_id, day, fido_accordato, saldo + coalesce(sum(CASE WHEN day > data_saldo THEN netto END) OVER (
        PARTITION BY l.conto_id, data_saldo ORDER BY day), 0) AS balance
    FROM latest l LEFT JOIN moved m ON m.conto_id = l.conto_id AND m.data_operazione = day
)
SELECT conto_id, year(day) AS anno, month(day) AS mese, count(*) AS giorni_scoperto,
    count(*) FILTER (balance < -coalesce(fido_accordato, 0)) AS giorni_oltre_fido,
    min(balance) AS saldo_minimo, sum(balance) AS somma_scoperti
FROM balances WHERE balance < 0 GROUP BY ALL
