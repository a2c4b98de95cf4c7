-- The monthly segment flow mart as the monthly refresh stores it.
SELECT * FROM monthly_segment_flows
