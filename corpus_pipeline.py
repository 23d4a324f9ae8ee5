"""Pipeline that turns raw documents into token files for training.

Every stage takes the session, the previous stage's output, and the data directory. All but the
last return rows of their input with every column unchanged, regardless of column names. Empty
input produces empty output.

Stages are evaluated lazily on write, so each one leaves the session configured for small batches.
`run_pipeline` restores the previous settings.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from payrank.llm.decontamination.scan import drop_contaminated
from payrank.llm.mixing import mix_sources, round_robin_weights
from payrank.llm.queries import (
    SOURCE_WEIGHTS,
    train_toxicity_model,
    export_training_tokens,
)
from payrank.llm.similarity.join import drop_near_duplicates
from payrank.llm.staging import ARROW_BATCH_BYTES, PARQUET_BATCH_ROWS, session_setting
from payrank.llm.tables import BENCHMARK, DOCUMENTS
from payrank.llm.toxicity.scoring import drop_toxic
from payrank.session import get_session
from payrank.sources.tables import publish
from payrank.workspace import resolve_output_folder

# Spark's default batch sizes assume short rows. With whole documents, batches use hundreds of MB
# of heap, off-heap and Python memory per executor, which is not released for later stages.
BATCH_BYTES = 2**20
BATCH_ROWS = 256


def _set_parquet_batch_size(spark: SparkSession) -> None:
    spark.conf.set(ARROW_BATCH_BYTES, BATCH_BYTES)
    spark.conf.set(PARQUET_BATCH_ROWS, BATCH_ROWS)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags.

    Null and empty texts are kept. Each row, including duplicates, is scored independently on its
    full text.
    """
    _set_parquet_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(docs, data_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by whole-document similarity, keeping the lowest id in each cluster.

    Null and blank texts are kept. Rows with a null id are dropped, and ids are deduplicated.
    """
    _set_parquet_batch_size(spark)
    return drop_near_duplicates(docs)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, leaving the rest unchanged.

    Null and empty texts are kept. Each row, including duplicates, is checked independently on its
    full text.
    """
    _set_parquet_batch_size(spark)
    return drop_contaminated(docs, BENCHMARK.read(spark, data_dir))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights, using each row at most three times.

    Null and blank texts are dropped. A null source is its own group. Texts are never truncated.
    """
    _set_parquet_batch_size(spark)
    return mix_sources(docs, round_robin_weights(*SOURCE_WEIGHTS))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and read back each row's `doc_id`, `start`, token count and token ids.

    Every row, including duplicates, is encoded in full. Null and empty texts yield only the
    end-of-text token.
    """
    _set_parquet_batch_size(spark)
    return export_training_tokens(docs, batch_bytes=BATCH_BYTES)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("mixing", mixed),
    ("token_ids", tokenized),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages in order, writing each output under its stage name and reading it back."""
    output_path = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = DOCUMENTS.read(spark, data_dir)
    with (
        session_setting(spark, ARROW_BATCH_BYTES, BATCH_BYTES),
        session_setting(spark, PARQUET_BATCH_ROWS, BATCH_ROWS),
    ):
        for name, stage in STAGES:
            docs = publish(stage(spark, docs, data_dir), f"{output_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="folder for the result of every stage")
    run_pipeline(get_session(), **vars(parser.parse_args()))
