WITH RECURSIVE accounts AS (FROM stg_customers WHERE customer_id <> 'None'),
held (customer_id, kind, contact) AS (
    SELECT DISTINCT customer_id, unnest([1, 2, 3]),
           unnest([regexp_replace(customer_identification, '[^0-9]', '', 'g'),
                   regexp_replace(customer_phone_number, '[^0-9]', '', 'g'),
                   lower(trim(customer_email, ' '))])
    FROM accounts
), contacts AS (
    FROM held WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10
), links AS (
    SELECT one.customer_id AS reached, other.customer_id AS next
    FROM contacts AS one JOIN contacts AS other USING (kind, contact)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, next FROM reach JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
