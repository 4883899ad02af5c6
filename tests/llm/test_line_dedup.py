import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from halocline.llm import _prefix_filter, jobs, line_dedup
from halocline.llm._blocks import BLOCK_BYTES_CONFIG_KEY
from halocline.llm.line_dedup import remove_duplicate_lines
from tests.llm import samples
from tests.llm.samples import make_documents_df, generate_text
from tests.support.compare import assert_same_rows

COLUMNS = ["doc_id", "text", "n_lines", "removed_lines"]


def brute_force_line_dedup(documents, threshold=Fraction(4, 5)):
    """Deduplicate lines by Jaccard similarity against every earlier line that shares a word."""
    lines = {
        (samples.place(doc_id), line_number, frozenset(words))
        for doc_id, text in documents
        for line_number, line in enumerate(samples.lower(text).split("\n"))
        if (words := samples.spaced_words(line))
    }
    ordered, postings, removed = (
        sorted(lines, key=lambda line: line[:2]),
        defaultdict(list),
        set(),
    )
    numerator, denominator = threshold.as_integer_ratio()
    for rank, line in enumerate(ordered):
        size = len(line[2])
        for candidate, overlap in Counter(
            r for word in line[2] for r in postings[word]
        ).items():
            if overlap * denominator >= numerator * (
                size + len(ordered[candidate][2]) - overlap
            ):
                removed |= {line} if ordered[candidate][:2] < line[:2] else set()
        for word in line[2]:
            postings[word].append(rank)

    for doc_id, text in documents:
        doc_lines = (text or "").split("\n")
        word_sets = [
            frozenset(samples.spaced_words(samples.lower(raw_line)))
            for raw_line in doc_lines
        ]
        removed_lines = [
            n
            for n, words in enumerate(word_sets)
            if (samples.place(doc_id), n, words) in removed
        ]
        deduped_text = "\n".join(
            raw_line for n, raw_line in enumerate(doc_lines) if n not in removed_lines
        )
        yield doc_id, None if text is None else deduped_text, sum(
            map(bool, word_sets)
        ), removed_lines


def make_near_duplicate_documents(seed: int) -> list[samples.Document]:
    """Build documents from line variants of many lengths, above and below the similarity threshold."""
    rng, lines = random.Random(seed), []
    for size in [*range(1, 14), 20, 40, 70, 79, 81, 90, 150, 170, 330, 700, 1400]:
        words = [f"w{n}" for n in rng.sample(range(30 + 3 * size), size)]
        for _ in range(10 if size < 200 else 5):
            extra_words = [
                f"W{rng.randrange(9000)}" for _ in range(rng.randint(0, size // 6 + 1))
            ]
            lines.append(
                " ".join(
                    rng.sample(words, size - rng.randint(0, size // 5)) + extra_words
                )
            )
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]


@pytest.mark.parametrize("threshold", ["0.8", "0.5", "1"])
def test_matches_brute_force(spark, tiny_blocks, threshold):
    documents = (
        make_near_duplicate_documents(len(threshold) + int(threshold[-1]))
        + samples.make_edge_case_documents()
    )
    result = remove_duplicate_lines(
        make_documents_df(spark, documents), float(threshold)
    )
    assert_same_rows(
        result.select(COLUMNS), brute_force_line_dedup(documents, Fraction(threshold))
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    documents = [
        (1, "a b c d\n\nx y z"),
        (2, "A b c d e\n\nx y z q"),
        (3, "b c d e\nz y x x"),
    ]
    assert_same_rows(
        remove_duplicate_lines(make_documents_df(spark, documents)).select(
            "doc_id", "text"
        ),
        [(1, "a b c d\n\nx y z"), (2, "\nx y z q"), (3, "")],
    )


def test_large_near_duplicate_cluster_is_split_to_limit_comparisons(
    spark, configure, monkeypatch
):
    configure({BLOCK_BYTES_CONFIG_KEY: "1024"})
    documents = [(n, f"a b c d e f g h i j k l own{n}") for n in range(1000)]
    pair_counts = []
    original_verified = line_dedup._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    result = remove_duplicate_lines(make_documents_df(spark, documents))
    assert [row.doc_id for row in result.filter("text != ''").collect()] == [0]
    assert len(pair_counts) > 1 and sum(pair_counts) < 8 * len(documents)


def test_finds_match_among_many_false_positive_candidates(spark, monkeypatch):
    # With all bitmaps equal, every line that shares a rare word is a candidate.
    original_bitmaps = _prefix_filter._bitmaps
    monkeypatch.setattr(
        _prefix_filter, "_bitmaps", lambda *args: original_bitmaps(*args) * 0
    )
    documents = [(n, generate_text(n, 14, vocabulary=22)) for n in range(600)]
    expected = list(brute_force_line_dedup(documents))
    assert 10 < sum(not text for _, text, _, _ in expected) < 500
    assert_same_rows(
        remove_duplicate_lines(make_documents_df(spark, documents)).select(COLUMNS),
        expected,
    )


def test_extra_columns_and_empty_tables(spark):
    docs = samples.with_clashing_columns(make_documents_df(spark, [(1, "a\na")]))
    samples.assert_columns_preserved(remove_duplicate_lines(docs))
    assert (
        remove_duplicate_lines(make_documents_df(spark, [])).select(COLUMNS).collect()
        == []
    )


def test_job_matches_reference(spark, realistic):
    expected = brute_force_line_dedup(
        samples.read_stored_rows(realistic, "documents", "doc_id", "text")
    )
    assert_same_rows(
        jobs.deduplicated_lines(spark, realistic).select(COLUMNS), expected
    )
