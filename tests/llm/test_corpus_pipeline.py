from collections import Counter

import pyarrow as pa

import corpus_pipeline
from payrank.llm.queries import benchmark_overlap
from payrank.llm.tables import DOCUMENTS, LABELS
from payrank.sources.tables import publish
from tests.llm.support import documents, edge_case_rows, collect_tuples
from tests.llm.test_similarity import brute_force_similarity_groups


def test_each_stage_consumes_previous_stage_output(spark, dataset, tmp_path):
    data_dir = dataset("sf0.01").path

    tokens_df = corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path))

    docs = set(collect_tuples(DOCUMENTS.read(spark, data_dir)))
    non_toxic, deduplicated, decontaminated, mixed = (
        collect_tuples(spark.read.parquet(f"{tmp_path}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert docs > set(non_toxic) > set(deduplicated) > set(decontaminated) > set(mixed)

    labels = collect_tuples(LABELS.read(spark, data_dir))
    retained_ids = {row[0] for row in non_toxic}
    retained_counts = Counter(
        toxic for doc_id, toxic in labels if doc_id in retained_ids
    )
    total_counts = Counter(toxic for _, toxic in labels)
    assert (
        retained_counts[0] >= 0.99 * total_counts[0]
        and retained_counts[1] <= 0.2 * total_counts[1]
    )

    canonical_ids = {
        group_id
        for _, _, group_id, _ in brute_force_similarity_groups(
            row[:2] for row in non_toxic
        )
    }
    contaminated = benchmark_overlap(spark, data_dir).filter("contaminated").collect()
    assert sorted(row[0] for row in deduplicated) == sorted(canonical_ids)
    assert {row[0] for row in decontaminated} == canonical_ids - {
        row.doc_id for row in contaminated
    }
    assert max(Counter(mixed).values()) in (2, 3)
    assert sorted(collect_tuples(tokens_df, "doc_id")) == sorted(
        row[:1] for row in mixed
    )


def test_all_stages_handle_edge_cases_and_empty_input(spark, dataset, tmp_path):
    data_dir = dataset("sf0.001").path
    for rows, expected in [
        (edge_case_rows(), [(9004,), (9005,), (9006,), (9007,)]),
        ([], []),
    ]:
        docs_df = input_df = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.columns == input_df.columns
            docs_df = publish(
                stage(spark, docs_df, data_dir), f"{tmp_path}/{len(rows)}/{name}"
            )
        assert collect_tuples(docs_df, "doc_id") == expected


def test_arrow_batch_size_is_bounded_for_long_documents(spark, configure, dataset):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    configure("spark.sql.parquet.columnarReaderBatchSize", "4096")
    docs_df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 4000) AS text"
    )

    def measure_batches(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    clean_df = corpus_pipeline.without_contaminated(
        spark, docs_df, dataset("sf0.001").path
    )

    batch_sizes = [
        size
        for (size,) in clean_df.mapInArrow(measure_batches, "bytes bigint").collect()
    ]
    assert sum(batch_sizes) > 300 * 20_000 and max(batch_sizes) < 1.1 * 2**20
