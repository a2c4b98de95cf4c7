-- Final content of the streamed enriched transaction table.
SELECT * FROM enriched_transactions
