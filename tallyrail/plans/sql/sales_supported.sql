SELECT * FROM sale_events WHERE data_store IN ('DB', 'ES')
