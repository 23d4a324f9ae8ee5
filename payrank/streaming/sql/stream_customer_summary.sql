SELECT * FROM customer_summary
