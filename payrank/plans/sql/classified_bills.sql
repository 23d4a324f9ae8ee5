-- Every billing row with its status resolved and its finite amount rounded to cents.
SELECT *,
    nfc_normalize(nm_status_cobranca) = 'PAGO' AS is_paid,
    nfc_normalize(nm_status_cobranca) = 'NÃO PAGO' AS is_unpaid,
    try_cast(num_valor_cobranca::VARCHAR AS DECIMAL(30, 2)) AS amount
FROM billing_transactions
