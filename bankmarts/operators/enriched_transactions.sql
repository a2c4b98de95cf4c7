-- Completed transactions with their account and the owner's current segment, region and package.
SELECT
  m.movimento_id, m.data_operazione, m.tipo_operazione, m.categoria, m.canale, m.importo, m.stato,
  a.conto_id, c.cliente_id, c.segmento, c.regione, c.pacchetto_id
FROM movimenti AS m
JOIN conti AS a ON a.conto_id = m.conto_id
JOIN clienti AS c ON c.cliente_id = a.cliente_id
WHERE m.stato = 'COMPLETATO'
