"""Tests for the quality and toxicity classifiers on held-out data. Junk text and insults are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm.characters import Characters
from deskpulse.llm.deobfuscation import deobfuscate
from deskpulse.llm.quality import drop_low_quality, fit_quality, score_quality
from deskpulse.llm.toxicity import fit_toxicity, score_toxicity
from deskpulse.llm.training import SampleLimits, sample_labelled_documents
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_junk_text,
    sort_rows,
    collect_sorted_tuples,
    make_prose,
)

LABEL_SCHEMA = "doc_id long, label int"


def graded(number: int) -> tuple[str, int]:
    return (
        (make_prose(number, 4 + number % 90), 1)
        if number % 3
        else (make_junk_text(number, 20 + number % 50), 0)
    )


def insulting(number: int) -> tuple[str, int]:
    text = make_prose(number, 10 + number % 90)
    return (
        (text, 0)
        if number % 4
        else (replace_random_words(text, number, 1 + number % 3, INSULTS), 1)
    )


def fit_on_examples(spark, fit, make_example, doc_ids=range(400)):
    docs_df = documents(
        spark, [(doc_id, make_example(doc_id)[0]) for doc_id in doc_ids]
    )
    return fit(
        docs_df,
        documents(
            spark,
            [(doc_id, make_example(doc_id)[1]) for doc_id in doc_ids],
            LABEL_SCHEMA,
        ),
    )


@pytest.fixture(scope="module")
def quality(spark):
    return fit_on_examples(spark, fit_quality, graded)


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_on_examples(spark, fit_toxicity, insulting)


def test_quality_filter_drops_held_out_junk_and_keeps_prose(spark, quality):
    docs_df = documents(
        spark, [(doc_id, graded(doc_id)[0]) for doc_id in range(1000, 1200)]
    )
    filtered_df = drop_low_quality(docs_df, quality, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row[0] for row in filtered_df.collect()) == [
        doc_id for doc_id in range(1000, 1200) if graded(doc_id)[1]
    ]


def test_quality_score_uses_full_text(quality):
    prefix = make_prose(1, 5_000)
    prose_score, junk_score = quality.score(
        pa.array(
            [
                f"{prefix} {make_prose(2, 150_000)}",
                f"{prefix} {make_junk_text(3, 150_000)}",
            ]
        )
    )
    assert prose_score > 0.9 and junk_score < 0.1


def test_quality_model_is_independent_of_row_order(spark, quality):
    assert np.array_equal(
        fit_on_examples(spark, fit_quality, graded, range(399, -1, -1)).vectors,
        quality.vectors,
    )


def test_toxicity_model_flags_held_out_insults_but_not_clean_text(spark, toxicity):
    docs_df = documents(
        spark, [(doc_id, insulting(doc_id)[0]) for doc_id in range(1000, 1200)]
    )
    assert all(
        (score >= 0.7) == insulting(doc_id)[1]
        for doc_id, score in score_toxicity(docs_df, toxicity).collect()
    )


def test_obfuscated_insults_are_restored_and_flagged(spark, toxicity):
    obfuscations = {
        "1d10t": "idiot",
        "L0$3R": "loser",
        "m o r o n": "moron",
        "s.t.u.p.1.d": "stupid",
        "wooooorthl3ss": "worthless",
        "i d i o t l o s e r": "idiot loser",
        "loooo000ser": "loser",
    }
    docs_df = documents(
        spark,
        [(doc_id, f"bace {text} dimo") for doc_id, text in enumerate(obfuscations)],
    )
    assert [
        text
        for _, text in collect_sorted_tuples(deobfuscate(docs_df, toxicity.channel))
    ] == [f"bace {t} dimo" for t in obfuscations.values()]
    assert all(score >= 0.7 for _, score in score_toxicity(docs_df, toxicity).collect())


def test_deobfuscation_leaves_plain_words_and_numbers_unchanged(toxicity):
    texts = [make_prose(1, 200), "555-0100 1 2 3 4.50 !!!", "漢字 😀", ""]
    assert toxicity.channel.restore(pa.array(texts)).to_arrow().to_pylist() == texts


def test_detects_insult_at_end_of_long_text(toxicity):
    long_text = f"{make_prose(1, 150_000)} {'b4' * 20_000}"
    clean_score, toxic_score = toxicity.score(
        pa.array([long_text, f"{long_text} stupid m0ron"])
    )
    assert clean_score < 0.3 and toxic_score > 0.9


def test_viterbi_finds_minimum_cost_path(toxicity):
    channel = toxicity.channel
    rng = np.random.default_rng(0)
    candidates = rng.choice([ord(letter) for letter in "idotlse "], (10, 6, 3)).astype(
        np.uint32
    )
    candidates[:, -1], costs = ord(" "), rng.integers(0, 400, (10, 6, 3))
    best_paths = channel.best_paths(
        candidates.reshape(-1, 3), costs.reshape(-1, 3), np.arange(11) * 6
    ).reshape(10, 6)
    for lattice, lattice_costs, best_path in zip(candidates, costs, best_paths):

        def compute_path_cost(path):
            emission_cost = sum(
                lattice_costs[i][lattice[i] == code_point].min()
                for i, code_point in enumerate(path)
            )
            return emission_cost + channel.cost_of(
                Characters.of(pa.array(["".join(map(chr, path))]))
            )

        assert compute_path_cost(best_path) == min(
            map(compute_path_cost, product(*lattice))
        )


@pytest.mark.parametrize(
    ("score", "model"), [(score_quality, "quality"), (score_toxicity, "toxicity")]
)
def test_edge_case_row_scores_depend_only_on_text(request, spark, score, model):
    model, rows = request.getfixturevalue(model), [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one one"),
        (3, "one"),
        (9, "one"),
    ]
    expected = [
        (doc_id, float(model.score(pa.array([text or ""]))[0])) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(score(documents(spark, rows), model)) == sort_rows(
        expected
    )
    assert all(0 <= value <= 1 for _, value in expected)


@pytest.mark.parametrize(
    ("fit", "score", "expected"),
    [(fit_quality, score_quality, 0.5), (fit_toxicity, score_toxicity, 0.01)],
)
def test_model_fitted_on_empty_input_returns_default_score(spark, fit, score, expected):
    model = fit(documents(spark, []), documents(spark, [], LABEL_SCHEMA))
    assert score(documents(spark, []), model).isEmpty()
    assert model.score(pa.array(["any t3xt", None])) == pytest.approx(expected)


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark,
        [*[(n, f"text {n:05}") for n in range(50)], (50, "x" * 1000), (None, "no id")],
    )
    labels = [
        *[(n, n % 2) for n in range(4, 5000)],
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (None, 1),
        (5, 1),
    ]
    labels = documents(spark, labels, LABEL_SCHEMA)
    expected = [(f"text {n:05}", n % 2) for n in range(4, 50)]
    assert (
        collect_sorted_tuples(
            sample_labelled_documents(
                docs_df, labels, SampleLimits(rows=100, text_bytes=900)
            )
        )
        == expected
    )
    assert (
        sample_labelled_documents(
            docs_df, labels, SampleLimits(rows=100, text_bytes=95)
        ).count()
        == 9
    )
    assert (
        sample_labelled_documents(
            docs_df, labels, SampleLimits(rows=7, text_bytes=9000)
        ).count()
        == 7
    )
