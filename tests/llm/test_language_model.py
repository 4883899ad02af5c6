import math
from collections import Counter

import pytest

from halocline.llm import jobs
from halocline.llm.language_model import compute_backoff_scores
from tests.llm import samples
from tests.llm.samples import make_documents_df, plain_words, generate_text
from tests.support.compare import assert_same_rows


def count_ngrams(texts, order):
    """Count n-grams up to length `order`, storing the total word count under the empty n-gram."""
    counts = Counter()
    for words in map(plain_words, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def reference_backoff_scores(documents, training=None, order=3, backoff=0.4):
    corpus_counts = count_ngrams(
        [text for _, text in documents if training is None], order
    )
    corpus_counts += count_ngrams([text for _, text in training or []], order)

    def score_ngram(ngram, doc_counts):
        if not ngram:
            return 1 / max(corpus_counts[()] - doc_counts[()], 1), 0
        if count := corpus_counts[ngram] - doc_counts[ngram]:
            return count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]), len(
                ngram
            )
        lower_order_score, matched_order = score_ngram(ngram[1:], doc_counts)
        return backoff * lower_order_score, matched_order

    for doc_id, text in documents:
        words, doc_counts = plain_words(text), count_ngrams(
            [text] if training is None else [], order
        )
        scores = [
            score_ngram(tuple(words[max(0, i - order) : i]), doc_counts)
            for i in range(1, len(words) + 1)
        ]
        log_score, order_counts = sum(math.log(s) for s, _ in scores) + 0.0, Counter(
            n for _, n in scores
        )
        yield doc_id, len(words), log_score, [order_counts[n] for n in range(order + 1)]


def make_small_vocabulary_corpus(seed: int) -> list[samples.Document]:
    return [
        (n, generate_text(seed + n, n % 70, vocabulary=5 + n).title())
        for n in range(150)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_reference(spark, tiny_blocks, order):
    documents = make_small_vocabulary_corpus(0) + samples.make_edge_case_documents()
    result = compute_backoff_scores(
        make_documents_df(spark, documents), order=order
    ).drop("perplexity")
    assert_same_rows(
        result, reference_backoff_scores(documents, order=order), tolerance=1e-6
    )


@pytest.mark.parametrize(
    "training", [make_small_vocabulary_corpus(1000), []], ids=["some", "none"]
)
def test_scores_with_separate_training_corpus_match_reference(
    spark, tiny_blocks, training
):
    documents = make_small_vocabulary_corpus(0)
    result = compute_backoff_scores(
        make_documents_df(spark, documents),
        make_documents_df(spark, training).select("text"),
    )
    assert_same_rows(
        result.drop("perplexity"),
        reference_backoff_scores(documents, training),
        tolerance=1e-6,
    )


def test_perplexity_handles_extra_columns_and_empty_input(spark):
    docs = samples.with_clashing_columns(
        make_documents_df(spark, [(1, "a b"), (2, "A, b!"), (3, None)])
    )
    result = compute_backoff_scores(docs).select("doc_id", "perplexity")
    assert_same_rows(
        result, [(1, math.sqrt(2)), (2, math.sqrt(2)), (3, None)], tolerance=1e-9
    )
    assert compute_backoff_scores(make_documents_df(spark, [])).collect() == []


def test_language_model_job_matches_reference(spark, realistic):
    expected = reference_backoff_scores(
        samples.read_stored_rows(realistic, "documents", "doc_id", "text")
    )
    result = jobs.language_model_scores(spark, realistic).drop("perplexity")
    assert_same_rows(result, expected, tolerance=1e-6)
