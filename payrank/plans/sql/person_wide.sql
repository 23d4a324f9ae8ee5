SELECT
    nationalid AS fiscaldocument,
    givenname AS nm_primeiro_nome,
    middleinitial AS nm_inicial_segundo_nome,
    surname AS nm_ultimo_nome,
    CASE WHEN gender = 'male' THEN 'Masculino' WHEN gender IS NOT NULL THEN 'Feminino' END
        AS nm_genero,
    try_strptime(regexp_extract(birthday, '^\d{1,2}/\d{1,2}/\d{4}'), '%m/%d/%Y')::DATE
        AS dt_nascimento,
    floor((DATE '2023-09-30' - dt_nascimento) / 365)::BIGINT AS num_idade,
    streetaddress AS nm_endereco,
    city AS nm_cidade,
    state AS nm_uf,
    zipcode AS nm_cep,
    coalesce(streetaddress, 'NA') || ', ' || coalesce(city, 'NA') || ' - '
        || coalesce(state, 'NA') || ' - ' || coalesce(zipcode, 'NA') AS nm_endereco_completo,
    emailaddress AS nm_email,
    telephonenumber AS nm_telefone
FROM person_raw
