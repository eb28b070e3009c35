SELECT record_id, doc ->> 'id' AS raw_id, @day{created_date} AS created_day
FROM (SELECT *, @header FROM @records{invoice_records})
WHERE created_day < CAST(fetched_at AS DATE)
