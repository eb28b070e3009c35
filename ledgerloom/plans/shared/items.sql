-- Each element of the items array of parsed records.
(SELECT *, unnest(@elements{doc -> 'items'}) AS item,
        CAST(generate_subscripts(@elements{doc -> 'items'}, 1) - 1 AS INTEGER) AS item_pos
 FROM $1)
