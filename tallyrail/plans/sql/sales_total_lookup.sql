SELECT DISTINCT request_id, sales_type, total IS NOT NULL AS found, total
FROM total_requests
LEFT JOIN sales_stream_totals USING (sales_type)
