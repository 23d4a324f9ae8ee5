"""Input table schemas and readers, and writers for Parquet output tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payrank.errors import InputError
from payrank.files import exists, open_in_task
from payrank.operators.small_tables import create_literal_table
from payrank.sources.xlsx_source import read_xlsx
from payrank.workspace import stored


@dataclass(frozen=True)
class Table:
    """An input table, stored as the Parquet file or directory `<data_dir>/<name>.parquet`.

    If that path does not exist, falls back to the first sheet of each workbook at `<name>.xlsx`.
    """

    name: str
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the declared columns. Raises `InputError` if any are missing."""
        actual_columns = {column.lower() for column in rows.columns}
        missing_columns = [
            column for column in self.types if column not in actual_columns
        ]
        if missing_columns:
            raise InputError(
                f"{self.name} lacks the column(s) {', '.join(missing_columns)}"
            )
        return rows.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.types.items()
            )
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema. Fails if the inferred schema lacks a column."""
        if xlsx_path := self.kept_in_workbooks(spark, data_dir):
            return stored(read_xlsx(spark, xlsx_path, self.ddl, requireColumns=True))
        return self.conform(spark.read.parquet(self.path(data_dir)))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like `read`, but fails if any file lacks a column, which Spark would fill with nulls."""
        if self.kept_in_workbooks(spark, data_dir):
            return self.read(spark, data_dir)
        df = spark.read.schema(self.ddl).parquet(self.path(data_dir))
        files = [(file,) for file in df.inputFiles()]
        if len(files) == 1:
            return self.read(spark, data_dir)

        @F.arrow_udf("array<string>")
        def read_file_columns(uris: pa.Array) -> pa.Array:
            return pa.array(
                map(_read_column_names, uris.to_pylist()), pa.list_(pa.string())
            )

        missing_columns = F.array_join(
            F.array_except(F.lit(self.columns), read_file_columns("file")), ", "
        )
        files_df = create_literal_table(spark, files, "file string").withColumn(
            "missing", missing_columns
        )
        if (
            invalid_file := files_df.orderBy(F.desc("missing"))
            .limit(1)
            .filter("missing <> ''")
            .first()
        ):
            raise InputError(
                f"{self.name} lacks the column(s) {invalid_file.missing} in {invalid_file.file}"
            )
        return df

    def kept_in_workbooks(self, spark: SparkSession, data_dir: str) -> str | None:
        """Return the xlsx path if it exists and the Parquet path does not, otherwise None."""
        path = f"{data_dir}/{self.name}.xlsx"
        return (
            path
            if not exists(spark, self.path(data_dir)) and exists(spark, path)
            else None
        )


def _read_column_names(uri: str) -> list[str]:
    with open_in_task(uri) as file:
        return [name.lower() for name in pq.read_schema(file).names]


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


PERSON_RAW = Table(
    "person_raw",
    _string_columns(
        "nationalid",
        "givenname",
        "middleinitial",
        "surname",
        "gender",
        "birthday",
        "streetaddress",
        "city",
        "state",
        "zipcode",
        "emailaddress",
        "telephonenumber",
    ),
)
PERSON_WORKBOOKS = Table(
    "person_workbooks",
    {
        "id_arquivo": "bigint",
        "nm_arquivo": "string",
        "ts_envio": "timestamp_ntz",
        "conteudo": "binary",
    },
)
MANUAL_CUSTOMERS = Table(
    "manual_customers",
    _string_columns(
        "fiscaldocument", "nm_nome", "nm_endereco_completo", "nm_email", "nm_telefone"
    ),
)
# Minimal billing schema: only the columns required for scoring.
BILLS = Table(
    "billing_transactions",
    {
        "id_transacao": "string",
        "fiscaldocument": "string",
        "dt_transacao": "date",
        "num_valor_cobranca": "double",
        "nm_status_cobranca": "string",
    },
)
DELIVERED_BILLS = Table(BILLS.name, {**BILLS.types, "ts_registro": "timestamp_ntz"})
BILL_CHANGES = Table(
    "billing_updates",
    {
        "id_alteracao": "bigint",
        **BILLS.types,
        "fl_excluida": "boolean",
        "ts_alteracao": "timestamp_ntz",
    },
)
FINANCIAL_HEALTH = Table(
    "financial_health",
    {
        "fiscaldocument": "string",
        "num_ltv": "double",
        "num_score_serasa": "bigint",
        "nm_possui_dividas_mercado": "string",
    },
)
EXTRACT_REQUESTS = Table(
    "extract_requests",
    {"id_pedido": "bigint", "fiscaldocument": "string", "ts_pedido": "timestamp_ntz"},
)
DISCOUNT_OVERRIDES = Table(
    "discount_overrides",
    {
        "id_ajuste": "bigint",
        "fiscaldocument": "string",
        "num_taxa": "double",
        "ts_ajuste": "timestamp_ntz",
    },
)
DISCOUNT_RULES = Table(
    "discount_rules",
    {
        "id_regra": "bigint",
        "nm_segmento": "string",
        "num_score_de": "double",
        "num_score_ate": "double",
        "num_taxa": "double",
    },
)
SEGMENT_PROFILES = Table(
    "segment_profiles",
    {
        "id_perfil": "bigint",
        "nm_perfil": "string",
        "nm_segmento": "string",
        "num_alvo_transacoes": "double",
        "num_alvo_transacoes_paga": "double",
        "num_alvo_valor_pago": "double",
        "num_alvo_transacoes_nao_paga": "double",
        "num_alvo_valor_nao_pago": "double",
    },
)
INDICATOR_SPECS = Table(
    "indicator_specs",
    {
        "nm_indicador": "string",
        "nm_medida": "string",
        "nm_status": "string",
        "num_dias": "int",
        "fl_maior_melhor": "boolean",
    },
)


def publish(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return it as read back from storage.

    `rebalance` can be disabled if tasks are already balanced and each has few partition values.
    """
    if partition_by and rebalance:
        # Keep the file count per partition low, and split skewed partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    table_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    # Spark puts partition columns last, so restore the original column order.
    return table_df.select(rows.columns) if partition_by else table_df


def replace_partitions(
    rows: DataFrame, path: str, column: str, days: Sequence[date]
) -> DataFrame:
    """Overwrite only the given date partitions of the table at `path`, and read them back."""
    observation = Observation()
    observed_df = rows.hint("rebalance", column).observe(
        observation, F.collect_set(column).alias("days")
    )
    writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=column)
    # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
    for day in set(days) - set(observation.get["days"]):
        rows.drop(column).limit(0).write.parquet(
            f"{path}/{column}={day}", mode="overwrite"
        )
    table_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table_df.filter(F.col(column).isin(*days)).select(rows.columns)
