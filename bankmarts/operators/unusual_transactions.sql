WITH payments AS (
    SELECT DISTINCT movimento_id, conto_id, data_operazione, importo
    FROM movimenti
    WHERE stato = 'COMPLETATO' AND importo < 0 AND conto_id IS NOT NULL AND data_operazione IS NOT NULL
)
SELECT p.movimento_id, p.conto_id, p.data_operazione, p.importo, count(*) AS num_precedenti,
    sum(-h.importo)::DOUBLE / count(*) AS media, stddev_pop(-h.importo::DOUBLE) AS deviazione
FROM payments p JOIN payments h
    ON h.conto_id = p.conto_id AND h.data_operazione < p.data_operazione
    AND h.data_operazione >= p.data_operazione - INTERVAL 12 MONTH
GROUP BY ALL
HAVING count(*) >= 10 AND -p.importo > media + 3 * deviazione
