import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halocline.llm import jobs
from halocline.llm._suffix_array import SuffixArray
from halocline.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import samples
from tests.llm.samples import make_documents_df, plain_words, generate_text
from tests.support.compare import assert_same_rows


def brute_force_overlaps(documents, items, window=13):
    """Find maximal matches by extending each matching word pair that starts a new match."""
    inverted_index = defaultdict(list)
    for item_id, text in set(items):
        item_words = plain_words(text)
        for offset, word in enumerate(item_words):
            inverted_index[word].append(
                ("" if item_id is None else str(item_id), item_words, offset)
            )
    for doc_id, text in documents:
        words, matches = plain_words(text), []
        for start, word in enumerate(words):
            for item_id, item_words, offset in inverted_index.get(word, ()):
                if start and offset and words[start - 1] == item_words[offset - 1]:
                    continue
                length, max_length = 1, min(
                    len(words) - start, len(item_words) - offset
                )
                while (
                    length < max_length
                    and words[start + length] == item_words[offset + length]
                ):
                    length += 1
                if length >= window or length == len(item_words):
                    matches.append((start, length, item_id, offset))
        n_matched = len(
            {start + k for start, length, _, _ in matches for k in range(length)}
        )
        yield doc_id, len(words), sorted(
            matches
        ), n_matched, 0 < n_matched and 20 * n_matched >= len(words)


def benchmark(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@given(st.lists(st.integers(0, 2)), st.lists(st.integers(1, 3), min_size=1, max_size=9))
def test_suffix_array_finds_all_occurrences(symbols, pattern):
    index = SuffixArray(np.array([*symbols, 0], np.int32), depth=9)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.order[low:high]) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 700])
def test_maximal_matches_equal_brute_force(spark, tiny_blocks, block_bytes):
    items = [(n, generate_text(n, 5 * n, vocabulary=2)) for n in range(1, 8)]
    items += [
        (20, "ha " * 20),
        (21, None),
        (22, "?!"),
        (None, "One"),
        (10, generate_text(9007, 40)),
    ]
    items += [(10, "second line"), (10, "second line"), (23, "cödé 😀")]
    documents = [(n, generate_text(100 + n, 150, vocabulary=2)) for n in range(40)]
    documents += [(50, "Ha, ha! " * 30), (51, items[6][1].upper().replace(" ", "-"))]
    documents += samples.make_edge_case_documents()
    result = find_contamination(
        make_documents_df(spark, documents),
        benchmark(spark, items),
        benchmark_block_bytes=block_bytes,
    )
    assert_same_rows(result.drop("text"), brute_force_overlaps(documents, items))


def test_contamination_requires_five_percent_overlap_and_13_word_match(spark):
    item = " ".join(f"q{n}" for n in range(30))
    ngram_13, ngram_12 = (" ".join(item.split()[5 : 5 + n]) for n in (13, 12))
    clean = [
        (2, f"{ngram_13} {generate_text(2, 248)}"),
        (3, ngram_12),
        (4, "q17 q18"),
        (5, None),
    ]
    docs = (
        make_documents_df(spark, [(1, f"{ngram_13} {generate_text(1, 247)}"), *clean])
        .coalesce(1)
        .orderBy("doc_id")
    )
    assert_same_rows(drop_contaminated(docs, benchmark(spark, [(1, item)])), clean)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = samples.with_clashing_columns(make_documents_df(spark, [(1, "a b")]))
    empty_benchmark = benchmark(spark, [])
    samples.assert_columns_preserved(
        find_contamination(docs, empty_benchmark), {"n_words", "matches"}
    )
    samples.assert_columns_preserved(drop_contaminated(docs, empty_benchmark))
    assert (
        drop_contaminated(
            make_documents_df(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_benchmark_overlap_job_matches_brute_force(spark, realistic):
    documents = samples.read_stored_rows(realistic, "documents", "doc_id", "text")
    items = samples.read_stored_rows(realistic, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, matches, n_matched, contaminated in brute_force_overlaps(
        documents, items
    ):
        item_ids = sorted({m[2] for m in matches})
        max_length = max((m[1] for m in matches), default=0)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_matched,
                len(item_ids),
                digest,
                contaminated,
                max_length,
                matches,
            )
        )
    assert any(row[5] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, realistic), expected)
