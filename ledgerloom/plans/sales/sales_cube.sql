SELECT CAST(grouping(month, category_name, customer_state_name) AS INTEGER) AS level,
       month, category_name, customer_state_name, count(*) AS lines, count(DISTINCT invoice_id) AS invoices,
       count(DISTINCT customer_id) AS customers, @money{item_total} AS revenue
FROM (SELECT *, @month{invoice_day} AS month FROM @fact)
GROUP BY CUBE (month, category_name, customer_state_name)
HAVING count(*) > 0
