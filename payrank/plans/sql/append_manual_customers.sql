SELECT * FROM person_normalize
UNION ALL BY NAME
SELECT * FROM manual_customers
