SELECT record_id, @bit{doc -> 'tax_included'} AS tax_included, @bit{doc -> 'stock_control'} AS stock_control
FROM @records{product_records}
