-- The customer 360 mart as the customer refresh stores it.
SELECT * FROM customer_360
