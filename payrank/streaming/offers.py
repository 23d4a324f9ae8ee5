"""Streaming offer lookup for negotiators' requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.scoring import SCORE
from payrank.plans import inputs
from payrank.sources.tables import EXTRACT_REQUESTS
from payrank.stores.keyed import StepFolders
from payrank.streaming.arrivals import (
    DEFAULT_BATCHES,
    read_table_stream,
    run_available_now,
)
from payrank.workspace import resolve_output_folder, stored

ANSWERS_DDL = f"""id_pedido bigint, {DOCUMENT_COLUMN} string, found boolean, {SCORE} double,
    nm_segmento string, rate double, debt double, offer_amount double"""


def answer_writer(
    requests_df: DataFrame, offers_df: DataFrame, sink: StepFolders
) -> DataStreamWriter:
    """Append one response per request. Offers are materialized once, not per micro-batch."""
    offer_columns = [SCORE, "nm_segmento", "rate", "debt", "offer_amount"]
    lookup_df = stored(
        offers_df.selectExpr(DOCUMENT_COLUMN, "true AS found", *offer_columns)
    )

    def write_responses(batch_df: DataFrame, batch_id: int) -> None:
        responses_df = batch_df.select("id_pedido", DOCUMENT_COLUMN).join(
            lookup_df, DOCUMENT_COLUMN, "left"
        )
        sink.write(
            responses_df.select("id_pedido", *lookup_df.columns).fillna(
                {"found": False}
            ),
            batch_id,
        )

    return requests_df.writeStream.foreachBatch(write_responses)


def stream_offer_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Look up the customer's score, segment and offer per request and write JSON to `answers`."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_offer_lookup")
    sink = StepFolders(spark, f"{job_dir}/answers", ANSWERS_DDL, file_format="json")
    requests_df = read_table_stream(spark, EXTRACT_REQUESTS, data_dir, job_dir, batches)
    run_available_now(
        answer_writer(requests_df, inputs.load_offers(spark, data_dir), sink), job_dir
    )
    return sink.read().drop("step")
