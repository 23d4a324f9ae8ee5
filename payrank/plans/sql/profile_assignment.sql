SELECT
    fiscaldocument, id_perfil, nm_perfil, nm_segmento,
    list_distance(features, target) AS distance
FROM feature_matrix
LEFT JOIN (
    SELECT *,
        [
            num_alvo_transacoes, num_alvo_transacoes_paga, num_alvo_valor_pago,
            num_alvo_transacoes_nao_paga, num_alvo_valor_nao_pago
        ] AS target
    FROM segment_profiles
) ON true
QUALIFY row_number() OVER (PARTITION BY fiscaldocument ORDER BY distance, id_perfil) = 1
