-- Each sale message with its event, reason, verdict, output topic and net amount.
WITH typed AS (
    SELECT * EXCLUDE (topic, fields), fields['eventId'] AS event_id,
           fields['salesType'] AS sales_type, fields['dataStore'] AS data_store,
           amount * 0.0025::DOUBLE AS exact
    FROM decoded_messages
    WHERE flow = 'sales'
)
SELECT *,
       CASE WHEN status <> 'ok' THEN status
            WHEN data_store IS NULL OR data_store NOT IN ('DB', 'ES') THEN 'unsupported_store'
            WHEN sales_type IS NULL THEN 'null_type'
            WHEN upper(sales_type) NOT IN ('CASH', 'CARD') THEN 'unsupported_type'
            WHEN upper(sales_type) = 'CARD' AND amount IS NULL THEN 'null_amount' END AS reason,
       CASE WHEN reason IS NULL THEN 'routed'
            WHEN reason LIKE 'unsupported%' THEN 'dropped' ELSE 'invalid' END AS verdict,
       if(data_store = 'DB', 'db-store-topic', 'es-store-topic') AS topic,
       floor(exact)::BIGINT + (exact - floor(exact) >= 0.5)::BIGINT AS card_fee,
       amount - if(upper(sales_type) = 'CARD', card_fee, 0) AS net_amount
FROM typed
