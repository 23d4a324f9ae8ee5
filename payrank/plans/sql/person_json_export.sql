SELECT *,
    list_count([
        fiscaldocument, nm_nome, nm_genero, dt_nascimento::VARCHAR, num_idade::VARCHAR,
        nm_endereco_completo, nm_email, nm_telefone
    ])::INTEGER AS field_count
FROM person_normalize
