-- Customers that own no account.
SELECT c.cliente_id, c.stato, c.segmento, c.data_apertura
FROM clienti AS c
WHERE NOT EXISTS (SELECT 1 FROM conti AS a WHERE a.cliente_id = c.cliente_id)
