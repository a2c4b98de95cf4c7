SELECT year(chiusura) AS anno, month(chiusura) AS mese, pacchetto_id, count(*) AS num_clienti_churned
FROM (
    SELECT pacchetto_id, (
        SELECT max(data_variazione) FROM variazioni_clienti v WHERE v.cliente_id = c.cliente_id AND v.stato = 'CHIUSO'
    ) AS chiusura
    FROM clienti c WHERE stato = 'CHIUSO' AND pacchetto_id IS NOT NULL
)
GROUP BY ALL
