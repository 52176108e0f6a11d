SELECT *, if(data_store = 'DB', 'db-store-topic', 'es-store-topic') AS topic
FROM sales_merged
