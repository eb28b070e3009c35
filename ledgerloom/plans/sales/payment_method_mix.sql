WITH delivered AS (
    SELECT response_id, fetched_at, generate_subscripts(results, 1) AS pos, unnest(results) AS doc
    FROM (SELECT *, @elements{@parsed{body} -> 'results'} AS results FROM payment_responses WHERE status = 200)
), newest AS (
    SELECT @non_blank{doc ->> 'id'} AS id, @month{@day{doc ->> 'date'}} AS month, @elements{doc -> 'payments'} AS paid
    FROM delivered WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT month, lower(@non_blank{payment ->> 'name'}) AS method, count(*) AS payments,
       @money{@amount{payment -> 'value'}} AS amount,
       @money{IF(place = 1, @amount{payment -> 'value'}, NULL)} AS first_amount
FROM (SELECT month, generate_subscripts(paid, 1) AS place, unnest(paid) AS payment FROM newest)
WHERE json_type(payment) = 'OBJECT'
GROUP BY ALL
