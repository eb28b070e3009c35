WITH source AS @records{invoice_records}
SELECT record_id, item_pos, coalesce(@non_blank{item ->> 'id'}, '0') AS item_id
FROM @items{source}
WHERE json_type(item) = 'OBJECT'
