SELECT partition_id, log_offset, symbol, price_text, event_time
FROM export_records
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset ORDER BY file_name, line_no) = 1
