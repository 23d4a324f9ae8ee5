SELECT * FROM customer_score
