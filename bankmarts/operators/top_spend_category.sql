-- Per account owner: the category of largest completed spend; ties to the smallest name, NULL last.
SELECT cliente_id, categoria AS categoria_top, tot_speso
FROM (
  SELECT
    cliente_id, categoria, tot_speso,
    ROW_NUMBER() OVER (PARTITION BY cliente_id ORDER BY tot_speso DESC, categoria ASC NULLS LAST) AS rn
  FROM customer_category_spend
) AS ranked
WHERE rn = 1
