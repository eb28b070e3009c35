-- Parsed invoice records with why they are malformed and the place of their first bad item.
(SELECT * EXCLUDE (faults),
        IF(@kind{doc} <> 'object', 'not_object', list_any_value(faults)) AS reason,
        IF(list_any_value(faults) IS NULL, NULL, list_position(faults, list_any_value(faults)) - 1) AS bad_pos
 FROM (SELECT *, @item_faults AS faults FROM $1))
