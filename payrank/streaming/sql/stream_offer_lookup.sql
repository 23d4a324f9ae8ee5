SELECT
    id_pedido, fiscaldocument, num_transacoes IS NOT NULL AS found,
    num_score, nm_segmento, rate, debt, offer_amount
FROM extract_requests
LEFT JOIN customer_score USING (fiscaldocument)
LEFT JOIN effective_discount USING (fiscaldocument)
