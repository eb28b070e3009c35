-- The id made from a row's lineage columns.
sha256(CAST(to_json(struct_pack($1)) AS VARCHAR))
