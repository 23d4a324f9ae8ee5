"""Normalize raw registry records into person tables."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.dates import age_in_years, parse_leading_date
from payrank.functions.text import or_missing
from payrank.operators.ordering import top_n_per_group

PERSON_DDL = f"""
    {DOCUMENT_COLUMN} string, nm_nome string, nm_genero string, dt_nascimento date, num_idade bigint,
    nm_endereco_completo string, nm_email string, nm_telefone string"""

CONTACT_COLUMNS = ["nm_nome", "nm_email", "nm_telefone"]


def _normalize_gender() -> Column:
    """Map exactly `male` to Masculino and any other non-null value to Feminino; preserve nulls."""
    is_male = F.col("gender") == "male"
    return F.when(is_male, "Masculino").when(~is_male, "Feminino")


def _demographic_columns(run_date: date) -> list[Column]:
    birth_date = parse_leading_date("birthday")
    return [
        _normalize_gender().alias("nm_genero"),
        birth_date.alias("dt_nascimento"),
        age_in_years(birth_date, run_date).alias("num_idade"),
    ]


def _joined(separator: str, *columns: Column | str) -> Column:
    return F.concat_ws(separator, *map(or_missing, columns))


def _full_address() -> Column:
    locality = _joined(" - ", "city", "state", "zipcode")
    return _joined(", ", "streetaddress", locality).alias("nm_endereco_completo")


def normalize_persons(
    raw: DataFrame, run_date: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the eight-column person table, preceded by any `keep` columns. No rows are dropped."""
    return raw.select(
        *keep,
        F.col("nationalid").alias(DOCUMENT_COLUMN),
        _joined(" ", "givenname", "middleinitial", "surname").alias("nm_nome"),
        *_demographic_columns(run_date),
        _full_address(),
        F.col("emailaddress").alias("nm_email"),
        F.col("telephonenumber").alias("nm_telefone"),
    )


def normalize_persons_wide(raw: DataFrame, run_date: date) -> DataFrame:
    """Build the 14-column person table with separate name and address fields. No rows are dropped."""
    return raw.select(
        F.col("nationalid").alias(DOCUMENT_COLUMN),
        F.col("givenname").alias("nm_primeiro_nome"),
        F.col("middleinitial").alias("nm_inicial_segundo_nome"),
        F.col("surname").alias("nm_ultimo_nome"),
        *_demographic_columns(run_date),
        F.col("streetaddress").alias("nm_endereco"),
        F.col("city").alias("nm_cidade"),
        F.col("state").alias("nm_uf"),
        F.col("zipcode").alias("nm_cep"),
        _full_address(),
        F.col("emailaddress").alias("nm_email"),
        F.col("telephonenumber").alias("nm_telefone"),
    )


def union_persons(persons: DataFrame, other: DataFrame) -> DataFrame:
    """Union two person tables by column name, filling missing columns with null."""
    return persons.unionByName(other, allowMissingColumns=True)


def select_registered_documents(raw: DataFrame) -> DataFrame:
    """Select the document of every raw person row."""
    return raw.selectExpr(f"nationalid AS {DOCUMENT_COLUMN}")


def deduplicate_contacts(persons: DataFrame) -> DataFrame:
    """Keep one contact row per document: the first by name, email and phone, with nulls last."""
    order = [F.asc_nulls_last(column) for column in CONTACT_COLUMNS]
    contacts = persons.select(DOCUMENT_COLUMN, *CONTACT_COLUMNS)
    return top_n_per_group(contacts, [DOCUMENT_COLUMN], order, 1).drop("position")


def count_rows_per_document(**tables: DataFrame) -> DataFrame:
    """Count the rows per non-null document in each table, using a single shuffle."""
    tagged = [
        df.selectExpr(DOCUMENT_COLUMN, f"{index} AS source")
        for index, df in enumerate(tables.values())
    ]
    counts = [
        F.expr(f"count_if(source = {index}) AS {name}")
        for index, name in enumerate(tables)
    ]
    documents = reduce(DataFrame.union, tagged).filter(
        F.col(DOCUMENT_COLUMN).isNotNull()
    )
    return documents.groupBy(DOCUMENT_COLUMN).agg(*counts)
