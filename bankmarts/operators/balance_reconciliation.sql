WITH snapshots AS (
    SELECT DISTINCT conto_id, data_saldo, saldo FROM saldi_conti WHERE saldo IS NOT NULL
), periods AS (
    SELECT conto_id, lag(data_saldo) OVER account AS data_da, data_saldo AS data_a,
        lag(saldo) OVER account AS saldo_iniziale, saldo AS saldo_finale
    FROM snapshots WINDOW account AS (PARTITION BY conto_id ORDER BY data_saldo)
), completed AS (
    SELECT DISTINCT movimento_id, conto_id, data_operazione, coalesce(importo, 0) AS importo
    FROM movimenti WHERE stato = 'COMPLETATO'
), summed AS (
    SELECT p.*, count(m.movimento_id) AS num_movimenti, coalesce(sum(m.importo), 0) AS movimenti_netti
    FROM periods p LEFT JOIN completed m
        ON m.conto_id = p.conto_id AND m.data_operazione > p.data_da AND m.data_operazione <= p.data_a
    WHERE p.data_da IS NOT NULL
    GROUP BY ALL
)
SELECT conto_id, data_da, data_a, saldo_iniziale, saldo_finale, num_movimenti, movimenti_netti,
    saldo_finale - saldo_iniziale - movimenti_netti AS scostamento
FROM summed
