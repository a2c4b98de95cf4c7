-- Final content of the streamed monthly segment flows: the batch mart without its load stamp.
SELECT * EXCLUDE (etl_loaded_at) FROM monthly_segment_flows
