SELECT
    fiscaldocument,
    coalesce(nm_primeiro_nome, 'NA') || ' ' || coalesce(nm_inicial_segundo_nome, 'NA') || ' '
        || coalesce(nm_ultimo_nome, 'NA') AS nm_nome,
    nm_genero, dt_nascimento, num_idade, nm_endereco_completo, nm_email, nm_telefone
FROM person_wide
