-- Transactions whose account is NULL or unknown, unchanged.
SELECT m.*
FROM movimenti AS m
WHERE NOT EXISTS (SELECT 1 FROM conti AS a WHERE a.conto_id = m.conto_id)
