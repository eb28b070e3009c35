SELECT record_id, product_id, product_price, product_cost, product_stock, tax_included, has_stock_control FROM @products
