WITH contacts AS (
    SELECT *
    FROM person_normalize
    QUALIFY row_number() OVER (
        PARTITION BY fiscaldocument ORDER BY nm_nome, nm_email NULLS LAST, nm_telefone NULLS LAST
    ) = 1
)
SELECT
    nm_segmento,
    row_number() OVER (PARTITION BY nm_segmento ORDER BY debt DESC, fiscaldocument)::INTEGER
        AS position,
    fiscaldocument, nm_nome, nm_email, nm_telefone, debt, rate, offer_amount
FROM effective_discount
JOIN contacts USING (fiscaldocument)
WHERE debt > 0
QUALIFY position <= 100
