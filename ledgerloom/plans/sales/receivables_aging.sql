WITH owed AS (
    SELECT doc ->> '$.customer.id' AS customer_id, DATE '2024-04-01' - @day{doc ->> 'date'} AS age,
           coalesce(stated, 0) - paid AS balance
    FROM @balances
)
SELECT customer_id, count(*) AS open_invoices,
       @money{IF(age <= 30, balance, 0)} AS due_30,
       @money{IF(age BETWEEN 31 AND 60, balance, 0)} AS due_60,
       @money{IF(age BETWEEN 61 AND 90, balance, 0)} AS due_90,
       @money{IF(age > 90, balance, 0)} AS due_older,
       @money{IF(age IS NULL, balance, 0)} AS undated
FROM owed
WHERE balance > 0
GROUP BY ALL
