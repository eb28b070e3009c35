-- The stated, itemized and paid totals of each invoice's newest record.
(SELECT @non_blank{doc ->> 'id'} AS invoice_id, doc,
        @cents{@amount{doc -> 'total'}} AS stated,
        coalesce(list_sum([@cents{@amount{json_extract(e, '$.total')}}
                           FOR e IN @elements{doc -> 'items'}]), 0) AS itemized,
        coalesce(list_sum([@cents{@amount{json_extract(e, '$.value')}}
                           FOR e IN @elements{doc -> 'payments'}]), 0) AS paid
 FROM @records{invoice_records}
 WHERE invoice_id IS NOT NULL
 @newest{invoice_id})
