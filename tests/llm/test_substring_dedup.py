import hashlib
import random

import pytest

from halocline.llm import jobs, substring_dedup
from halocline.llm.substring_dedup import remove_repeated_passages
from tests.llm import samples
from tests.llm.samples import make_documents_df, generate_text, spaced_words
from tests.support.compare import as_dicts, assert_same_rows


def brute_force_substring_dedup(documents, window=20):
    def enumerate_windows(text):
        words = spaced_words(text)
        return enumerate(
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    first_seen = {}
    for doc_id, text in documents:
        for start, words in enumerate_windows(text):
            position = samples.place(doc_id), start
            first_seen[words] = min(position, first_seen.get(words, position))
    for doc_id, text in documents:
        duplicate_starts = [
            i
            for i, words in enumerate_windows(text)
            if first_seen[words] < (samples.place(doc_id), i)
        ]
        removed, words = {
            i + k for i in duplicate_starts for k in range(window)
        }, spaced_words(text)
        retained_words = [word for i, word in enumerate(words) if i not in removed]
        yield doc_id, len(words), sorted(removed), retained_words


def collect_dedup_results(result):
    for row in as_dicts(result):
        removed = [
            span["start"] + k for span in row["removed"] for k in range(span["length"])
        ]
        assert len(removed) == row["n_removed"]
        yield row["doc_id"], row["n_words"], removed, spaced_words(row["text"])


def make_overlapping_documents(seed: int) -> list[samples.Document]:
    """Build documents from overlapping excerpts with varied whitespace, plus repetitive texts."""
    rng = random.Random(seed)
    source_words = generate_text(seed, 900).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_words))
        words = source_words[start : start + rng.choice([5, 19, 20, 21, 45, 600])]
        return rng.choice([" ", "\n", " \t "]).join(words)

    overlapping_texts = [
        " ".join(
            [sample_excerpt(), generate_text(n, 4), sample_excerpt(), sample_excerpt()]
        )
        for n in range(40)
    ]
    repetitive_texts = [
        "ha " * 700,
        "a b c " * 200,
        generate_text(1, 400, vocabulary=2),
        "x" + " ".join(source_words[:20]),
    ]
    return list(
        zip(rng.sample(range(-50, 500), 44), overlapping_texts + repetitive_texts)
    )


@pytest.mark.parametrize("window", [20, 3])
def test_matches_brute_force(spark, tiny_blocks, window):
    documents = make_overlapping_documents(window) + samples.make_edge_case_documents()
    result = remove_repeated_passages(make_documents_df(spark, documents), window)
    assert_same_rows(
        collect_dedup_results(result), brute_force_substring_dedup(documents, window)
    )


def test_preserves_whitespace_and_matches_do_not_span_documents(spark):
    documents = [
        (1, "a b c d"),
        (2, " x\n\na  b\tc\ny "),
        (3, "q a b"),
        (4, "c r"),
        (5, None),
    ]
    result = remove_repeated_passages(make_documents_df(spark, documents), window=3)
    expected = dict(documents) | {2: " x\n\ny "}
    assert_same_rows(result.select("doc_id", "text"), expected.items())


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    original_window_hashes = substring_dedup.window_hashes
    monkeypatch.setattr(
        substring_dedup,
        "window_hashes",
        lambda *args: original_window_hashes(*args) << 60,
    )
    documents = [(n, generate_text(n, 60)) for n in range(20)]
    result = remove_repeated_passages(make_documents_df(spark, documents))
    assert_same_rows(result.select("doc_id", "text"), documents)


def test_extra_columns_and_empty_tables(spark):
    docs = samples.with_clashing_columns(make_documents_df(spark, [(1, "a " * 21)]))
    assert list(collect_dedup_results(remove_repeated_passages(docs))) == [
        (1, 21, list(range(1, 21)), ["a"])
    ]
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference(spark, realistic):
    expected = [
        (
            doc_id,
            n_words,
            len(removed),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, removed, retained_words in brute_force_substring_dedup(
            samples.read_stored_rows(realistic, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(
        jobs.deduplicated_passages(spark, realistic).drop("removed"), expected
    )
