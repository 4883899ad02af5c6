"""Tests for the toxicity and quality classifiers. All toxic and low-quality texts are synthetic."""

import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from halocline.llm import jobs, toxicity
from halocline.llm._convolution import Architecture, ConvolutionalNetwork
from halocline.llm._examples import sample_labelled_texts
from halocline.llm.quality_classifier import (
    QualityClassifier,
    extract_features,
    train_quality_classifier,
)
from tests.llm import samples
from tests.llm.samples import make_documents_df, generate_text
from tests.support.compare import assert_same_rows

JOBS = {"toxic": (jobs.toxicity_scores, 4, 2), "quality": (jobs.quality_scores, 5, 0)}
INSULTS = ["grobnik", "snarfle", "blorp"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def make_toxic_text(seed: int, n_words: int, n_insults: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words, vocabulary=500).split()
    for index in rng.sample(range(n_words), n_insults):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def train_scorer(name: str, docs, labels):
    if name == "quality":
        return train_quality_classifier(docs, labels, "label").score
    model = toxicity.train_toxicity_model(docs, labels, "label")
    return lambda df: toxicity.score_toxicity(df, model)


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    documents = [(n, f"{n:010}") for n in range(100)] + [
        (100, "x" * 999),
        (101, "0" * 10),
    ]
    docs = make_documents_df(spark, documents)
    labels = create_labels_df(spark, [(n, 1) for n in range(5000)])
    assert len(sample_labelled_texts(docs, labels, "label", 1000, 10**6)[0]) == 101
    assert 19 <= len(sample_labelled_texts(docs, labels, "label", 20, 10**6)[0]) <= 20
    sample, _ = sample_labelled_texts(docs, labels, "label", 1000, 305)
    assert len(sample) == 30
    assert (
        sample == sample_labelled_texts(docs.coalesce(1), labels, "label", 1000, 305)[0]
    )


def test_labels_use_majority_vote_and_ignore_nulls(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d"), (4, None)]
    )
    labels = [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)]
    texts, targets = sample_labelled_texts(
        docs, create_labels_df(spark, labels), "label", 10, 100
    )
    assert dict(zip(texts.to_pylist(), targets)) == {"a": 0, "b": 1, "": 0}


def test_features_are_sqrt_of_relative_ngram_frequencies():
    _, values, offsets = extract_features(
        pa.array(["a b a b", None, "b!"]), bits=20, max_n=2
    )
    assert offsets.tolist() == [0, 4, 4, 7]
    assert sorted(values[:4] ** 2 * 7) == pytest.approx([1, 2, 2, 2])
    assert values[4:] ** 2 * 3 == pytest.approx([1, 1, 1])


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvolutionalNetwork(
        pa.array([], pa.string()), np.empty(0), Architecture(span=4)
    )
    network.embeddings = np.vstack([np.zeros(8), rng.normal(size=(30, 8))])
    network.layers = {
        name: rng.normal(size=layer.shape) for name, layer in network.layers.items()
    }
    indices = np.stack([np.arange(1, 31), np.zeros(30, int)])
    lengths = np.array([13, 0, 17])
    output_grads = np.array([1.0, 0.0, -2.0])
    layer_grads, embedding_grads = network.forward(indices, lengths)[1](output_grads)

    params_and_grads = [
        (network.layers[name], grad) for name, grad in layer_grads.items()
    ]
    for param, grad in [*params_and_grads, (network.embeddings[1:], embedding_grads)]:
        step = 1e-7 * rng.normal(size=param.shape) * (grad != 0)
        baseline = output_grads @ network.forward(indices, lengths)[0]
        param += step
        delta = output_grads @ network.forward(indices, lengths)[0] - baseline
        assert delta != 0 and delta == pytest.approx((grad * step).sum(), rel=1e-3)


def test_network_distinguishes_abuse_from_isolated_insult_at_any_position():
    targets = np.array([n % 5 == 0 for n in range(600)], float)
    texts = [
        make_toxic_text(n, 200, 8 if target else n % 25 == 1)
        for n, target in enumerate(targets)
    ]
    network = ConvolutionalNetwork(pa.array(texts[:400]), targets[:400])
    held_out = [
        *texts[400:],
        generate_text(1, 9000, 500) + " " + make_toxic_text(2, 9000, 900),
    ]
    batch_scores = network.probabilities(pa.array(held_out))
    assert ((batch_scores >= 0.3) == [*targets[400:], 1]).all()
    individual_scores = [
        network.probabilities(pa.array([text]))[0] for text in held_out
    ]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-5)


def test_network_save_load_preserves_scores_and_rejects_overwrite(spark, tmp_path):
    texts = pa.array([make_toxic_text(n, 50, n % 2 * 5) for n in range(60)])
    path = str(tmp_path / "model")
    network = ConvolutionalNetwork(
        texts[:40], np.arange(40) % 2.0, Architecture(widths=(1, 4))
    )
    network.save(spark, path)
    loaded = toxicity.load_toxicity_model(spark, path)
    assert loaded.shape == network.shape
    assert loaded.probabilities(texts).tolist() == network.probabilities(texts).tolist()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        network.save(spark, path)


def test_quality_classifier_save_load_preserves_scores(spark, tmp_path):
    docs = make_documents_df(
        spark, [(n, make_toxic_text(n, 50, n % 2 * 5)) for n in range(60)]
    )
    labels = create_labels_df(spark, [(n, n % 2) for n in range(40)])
    model = train_quality_classifier(docs, labels, "label", bits=12, max_n=3)
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityClassifier.load(spark, str(tmp_path / "model"))
    assert_same_rows(loaded.score(docs), model.score(docs))


def test_calibrates_thresholds_per_language(spark):
    class_scores = {
        "en": (0.1, 0.9),
        "de": (0.05, 0.205),
        "fr": (0.695, 0.9),
        None: (0.795, 0.99),
    }
    rows = [
        (lang, scores[n % 2], n % 2)
        for lang, scores in class_scores.items()
        for n in range(30)
    ]
    rows = [
        (n, *row) for n, row in enumerate([*rows, ("rare", 0.6, 1), ("rare", 0.4, 0)])
    ]
    scored = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, scored))
    expected = [("en", 0.5), ("de", 0.2), ("fr", 0.7), (None, 0.8), ("rare", 0.5)]
    assert_same_rows(flagged.select("lang", "threshold").distinct(), expected)
    assert flagged.where(col("rejected") != (col("toxic") == 1)).isEmpty()


@pytest.mark.parametrize("name", JOBS)
def test_handles_edge_cases_missing_labels_and_empty_input(spark, name):
    documents = samples.make_edge_case_documents()
    docs = samples.with_clashing_columns(make_documents_df(spark, documents))
    scorer = train_scorer(
        name,
        docs,
        create_labels_df(spark, [(d[0], n % 2) for n, d in enumerate(documents)]),
    )
    assert scorer(docs).where(col("score").between(0, 1)).count() == len(documents)
    assert (
        scorer(docs)
        .where("doc_id in (9001, 9002, 9003)")
        .select("score")
        .distinct()
        .count()
        == 1
    )
    samples.assert_columns_preserved(scorer(docs), {"score"})
    assert scorer(make_documents_df(spark, [])).collect() == []
    untrained_scorer = train_scorer(
        name, make_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert {row.score for row in untrained_scorer(docs).collect()} == {0.5}


@pytest.mark.parametrize("name", JOBS)
def test_job_predicts_held_out_labels(spark, realistic, name):
    job, n_folds, fold = JOBS[name]
    large_data_dir = str(Path(realistic).with_name("sf0.1"))
    result = job(spark, large_data_dir).toPandas()
    labels = dict(samples.read_stored_rows(large_data_dir, "labels", "doc_id", name))
    assert len(result) == len(
        samples.read_stored_rows(large_data_dir, "documents", "doc_id")
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % i) % n_folds == fold for i in result.doc_id
    ]
    assert list(result.predicted) == list(result.score >= 0.3)
    held_out = result.assign(label=result.doc_id.map(labels)).dropna().query("held_out")
    assert (held_out.predicted == held_out.label).groupby(
        held_out.label
    ).mean().min() > 0.9


@pytest.mark.parametrize("name", JOBS)
def test_scores_are_independent_of_held_out_labels_and_language(
    spark, realistic, tmp_path, name
):
    job, n_folds, fold = JOBS[name]
    docs, labels = (
        pd.read_parquet(f"{realistic}/{t}.parquet") for t in ("documents", "labels")
    )
    labels[name] ^= [
        zlib.crc32(b"%d" % i) % n_folds == fold for i in labels.doc_id
    ] * np.int32([1])
    labels.to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="elsewhere").to_parquet(
        tmp_path / "documents.parquet"
    )
    original, modified = (
        job(spark, str(d)).select("doc_id", "score") for d in (realistic, tmp_path)
    )
    assert_same_rows(original, modified, tolerance=1e-6)
