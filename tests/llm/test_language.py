import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from packetloom.llm import queries
from packetloom.llm.ftrl import Ftrl, fit_temperature, log_softmax
from packetloom.llm.language import NgramCounts, identify_language, train_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text
from tests.tables import frame

LABELLED_TEXT_SCHEMA = "text STRING, lang STRING"


def make_labelled_texts():
    """Return imbalanced training data with a few unusable rows. Half the majority class is copies of one text."""
    rows = [
        (generate_text(n, 40, lang), lang)
        for lang, count in zip(SYLLABLES, (400, 30, 12))
        for n in range(count)
    ]
    return [
        *rows,
        *rows[:1] * 400,
        (None, "aa"),
        ("123", "zz"),
        (generate_text(1, 9), None),
    ]


def test_ngram_counts_match_reference_implementation():
    texts = ["", "a", "12", "Ab ab, ÄB!x", "語語語", "b"]
    ngram_counts = NgramCounts.of(pa.array(texts))
    for text, counts in zip(
        texts, np.split(ngram_counts.counts, ngram_counts.offsets[1:-1])
    ):
        padded = "".join(
            char if char.isalpha() else " " for char in f"  {text.lower()}  "
        )
        ngrams = Counter(
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        )
        assert sorted(counts) == sorted(
            count for ngram, count in ngrams.items() if ngram.strip()
        )


def test_identifies_language_of_unseen_documents_from_full_text(spark):
    model = train_language_model(
        frame(spark, LABELLED_TEXT_SCHEMA, make_labelled_texts()), sample_size=90
    )
    assert model.languages == list(SYLLABLES)
    unseen = [
        (generate_text(n, 12, lang), lang)
        for lang in SYLLABLES
        for n in range(1_000, 1_020)
    ]
    unseen.append(
        (
            f"{generate_text(1, 3, 'aa')} {'1 ' * 100_000} {generate_text(2, 500, 'cc')}",
            "cc",
        )
    )
    predictions = identify_language(
        frame(spark, LABELLED_TEXT_SCHEMA, unseen), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )

    edge_cases = identify_language(
        frame(
            spark, "text STRING, Score INT", [(text, 7) for text in EDGE_CASE_TEXTS * 2]
        ),
        model,
    )
    assert edge_cases.columns == [
        "text",
        "lang_pred",
        "score",
    ] and edge_cases.count() == 2 * len(EDGE_CASE_TEXTS)
    for text, language, score in edge_cases.collect():
        assert (
            (language == "und")
            == (score == 0)
            == (not re.search(r"[^\W\d_]", text or ""))
        )


def test_model_is_independent_of_partitioning(spark):
    docs = frame(spark, LABELLED_TEXT_SCHEMA, make_labelled_texts())
    first, second = (
        train_language_model(docs.repartition(partitions), sample_size=60)
        for partitions in (1, 5)
    )
    assert (
        np.array_equal(first.weights, second.weights)
        and first.temperature == second.temperature
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0)), ([("kalo", "aa"), (None, "bb")] * 900, ("aa", 1))],
)
def test_handles_empty_or_single_class_training_data(spark, rows, expected):
    model = train_language_model(
        frame(spark, LABELLED_TEXT_SCHEMA, rows), sample_size=5
    )
    assert (
        identify_language(frame(spark, "text STRING", [("word",)]), model).first()[1:]
        == expected
    )
    assert identify_language(frame(spark, "text STRING", []), model).collect() == []


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    examples = [
        (np.array([label, rng.integers(3, 200)]), np.array([1.0, 0.3]))
        for label in labels
    ]
    weights = Ftrl(l1=1.0).fit(examples, labels, 200, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (4_000, 3))
    labels = np.array([rng.choice(3, p=row) for row in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    held_out = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out])
    assert len(held_out) > 300 and accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
