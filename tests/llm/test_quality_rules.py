from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, nullif

from halocline.llm import jobs
from halocline.llm.quality_rules import BAD, fit_label_model, add_text_signals
from tests.llm import samples
from tests.llm.samples import make_documents_df, spaced_words
from tests.support.compare import as_dicts, assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_counts(documents):
    for doc_id, text in documents:
        words = spaced_words(text)
        lines = [line for line in (text or "").split("\n") if spaced_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + k for i, t in enumerate(trigrams) if counts[t] > 1 for k in range(3)
        }
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        n_dup_lines = len(lines) - len(set(lines))
        yield doc_id, len(words), len("".join(words)), n_symbols, n_dup_lines, len(
            repeated_positions
        )


def test_text_signals_for_edge_case_rows(spark):
    documents = samples.make_edge_case_documents() + [
        (1, "a a a a"),
        (2, "x <y>\n \n \nx <y>\nx <y>\r\n#é"),
    ]
    signals = add_text_signals(
        samples.with_clashing_columns(make_documents_df(spark, documents))
    )
    scored = fit_label_model(signals).judge(signals)
    assert_same_rows(scored.select(BASE_COLUMNS), reference_quality_counts(documents))
    assert scored.where(col("quality").between(0, 1)).count() == len(documents)
    samples.assert_columns_preserved(scored, {"n_words", "votes"})


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote(spark):
    rng, n = np.random.default_rng(0), 40_000
    accuracy_on_good = np.array([0.98, 0.95, 0.7, 0.65, 0.6])
    accuracy_on_bad = np.array([0.9, 0.85, 0.6, 0.8, 0.55])
    is_good = rng.random(n) < 0.75
    is_correct = rng.random((n, 5)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (rng.random((n, 5)) < 0.8)
    votes_df = spark.createDataFrame(
        pd.DataFrame(votes, columns=list("abcde")).assign(good=is_good)
    )

    model = fit_label_model(votes_df, {name: nullif(name, lit(0)) for name in "abcde"})
    assert model.share_good == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    accuracy = (
        model.judge(votes_df).where((col("quality") >= 0.5) == col("good")).count() / n
    )
    assert accuracy > ((votes.sum(axis=1) >= 0) == is_good).mean() + 0.03
    assert accuracy > ((votes != BAD).all(axis=1) == is_good).mean() + 0.3


def test_empty_table_returns_prior_and_no_rows(spark):
    signals = add_text_signals(make_documents_df(spark, []))
    model = fit_label_model(signals)
    assert model.share_good == 0.5
    assert model.judge(signals).collect() == []


def test_job_agrees_with_human_quality_labels(spark, realistic):
    result = jobs.quality_votes(spark, realistic)
    documents = samples.read_stored_rows(realistic, "documents", "doc_id", "text")
    expected = [
        (*r, r[1] < 50 or 2 * r[5] > r[1]) for r in reference_quality_counts(documents)
    ]
    assert_same_rows(result.select(*BASE_COLUMNS, "base_failed"), expected)

    rows = as_dicts(result)
    labels = dict(samples.read_stored_rows(realistic, "labels", "doc_id", "quality"))
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        labeled_rows = [
            r for r in rows if labels.get(r["doc_id"]) == label and not r["base_failed"]
        ]
        assert np.mean([row["kept"] == label for row in labeled_rows]) >= min_recall
