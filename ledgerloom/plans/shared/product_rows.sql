-- Parsed product records that are well-formed, flattened.
(SELECT * EXCLUDE (doc, price),
        coalesce(doc ->> 'id', 'None') AS product_id,
        IF(json_exists(doc, '$.code'), doc ->> 'code', '') AS product_code,
        IF(json_exists(doc, '$.name'), doc ->> 'name', '') AS product_name,
        CASE WHEN lower(@non_blank{@text{price}}) IN ('nan', '+nan', '-nan') THEN NULL
             ELSE coalesce(@two_decimals{@number{price}}, 0) END AS product_price,
        CAST(0 AS DOUBLE) AS product_cost,
        @whole_number{doc -> 'available_quantity'} AS product_stock,
        IF(json_type(doc, '$.active') = 'BOOLEAN', (doc ->> 'active') = 'true', NULL) AS product_status,
        doc ->> '$.account_group.name' AS category_name,
        doc ->> 'type' AS product_type,
        doc ->> 'tax_classification' AS tax_classification,
        @bit{doc -> 'tax_included'} AS tax_included,
        doc ->> '$.unit.unit_label' AS unit_label,
        doc ->> '$.additional_fields.brand' AS brand,
        doc ->> '$.metadata.created' AS created_date,
        doc ->> '$.metadata.last_updated' AS last_updated,
        @bit{doc -> 'stock_control'} AS has_stock_control,
        len(@elements{doc -> 'warehouses'}) AS warehouse_count
 FROM (SELECT *, doc -> '$.prices[0].price_list[0].value' AS price FROM $1) WHERE @product_fault IS NULL)
