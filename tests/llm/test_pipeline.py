"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_junk_text,
    make_prose,
)

SCHEMA = "doc_id long, text string, source string, score string, kept int"

CLEAN = [(n, make_prose(n, 5 + n % 120)) for n in range(200)]
JUNK = [(200 + n, make_junk_text(n, 40)) for n in range(60)]
DUPLICATES = [(300 + n, make_prose(1000 + n // 3, 60)) for n in range(30)]
NEAR_DUPLICATES = [
    (400 + n, replace_random_words(make_prose(2000 + n // 3, 150), n, 1))
    for n in range(30)
]
EDGE_CASES = [
    *enumerate(EDGE_CASE_TEXTS, start=500),
    (600, make_prose(3000, 100_000)),
    (None, make_prose(3001, 50)),
    *CLEAN[50:52],
]


def write_tables(spark, data_dir, rows):
    docs = [
        (doc_id, text, (None, "a", "b", "hot", "hot")[n % 5], "extra", None)
        for n, (doc_id, text) in enumerate(rows)
    ]
    labels = [(doc_id, int(doc_id < 200), None) for doc_id, _ in rows[:260]]
    spark.createDataFrame(docs, SCHEMA).coalesce(2).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(
        1
    ).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tokenizer_dir, tmp_path_factory):
    """Run the pipeline stages in order and return their output rows, keyed by stage name."""
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN, *JUNK, *DUPLICATES, *NEAR_DUPLICATES, *EDGE_CASES],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "source", "score", "kept"]
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        results[name] = (docs_df := spark.read.parquet(f"{data_dir}/{name}")).collect()
    return results


def test_quality_stage_drops_junk_and_keeps_clean_documents(stages):
    retained = {row[:2] for row in stages["quality"]}
    assert retained >= {
        *CLEAN,
        *DUPLICATES,
        *NEAR_DUPLICATES,
        *EDGE_CASES[len(EDGE_CASE_TEXTS) :],
    } and retained.isdisjoint(JUNK)


def test_exact_dedup_stage_keeps_one_row_per_text(stages):
    assert sorted(row.text or "" for row in stages["exact_dedup"]) == sorted(
        {row.text or "" for row in stages["quality"]}
    )
    assert {row[:2] for row in stages["exact_dedup"]} & set(DUPLICATES) == set(
        DUPLICATES[2::3]
    )


def test_near_dedup_stage_keeps_one_document_per_cluster(stages):
    dropped = {
        row[:2] for row in set(stages["exact_dedup"]) - set(stages["near_dedup"])
    }
    assert dropped == set(NEAR_DUPLICATES) - set(NEAR_DUPLICATES[::3])


def test_mix_stage_resamples_whole_documents_to_source_targets(stages):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_tokens = Counter()
    for row in stages["near_dedup"]:
        source_sizes[row.source] += len(brute_force.words(row.text))
        max_doc_sizes[row.source] = max(
            max_doc_sizes[row.source], len(brute_force.words(row.text))
        )
    for row, num_copies in Counter(stages["mix"]).items():
        assert row in stages["near_dedup"] and num_copies <= 2
        sampled_tokens[row.source] += num_copies * len(brute_force.words(row.text))
    targets = brute_force.compute_mix_targets(
        source_sizes, {"a": 3, "b": 1, "hot": 2, None: 3}, 1.5, 2
    )
    assert all(
        abs(sampled_tokens[source] - target) <= max_doc_sizes[source] / 2 + 1
        for source, target in targets.items()
    )


def test_tokenize_stage_round_trips_every_mixed_row(stages):
    expected = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in stages["mix"]
    )
    assert (
        Counter((row.doc_id, row.decoded_sha256) for row in stages["tokenize"])
        == expected
    )
    assert all(
        0 < 4 * row.n_tokens == len(row.packed_ids) for row in stages["tokenize"]
    )


def test_empty_input_returns_empty_result(spark, tokenizer_dir, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "packed_ids", "decoded_sha256"]
        and result_df.isEmpty()
    )
