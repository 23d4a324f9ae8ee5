SELECT
    nm_genero, age_band, nm_uf,
    count(*) AS customers,
    avg(num_score) AS mean_score,
    median(num_score) AS median_score,
    sum(num_valor_pago::DECIMAL(30, 2))::DOUBLE AS paid_amount,
    sum(num_valor_nao_pago::DECIMAL(30, 2))::DOUBLE AS unpaid_amount
FROM customer_score
JOIN customer_categories USING (fiscaldocument)
GROUP BY ALL
