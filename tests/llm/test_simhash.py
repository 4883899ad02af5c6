import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, xxhash64

from halocline.llm import _golay, jobs, simhash
from halocline.operators.relational import BROADCAST_LIMIT_SETTING
from tests.llm import samples
from tests.llm.samples import make_documents_df, generate_text
from tests.support.compare import assert_same_rows
from tests.support.shuffles import count_shuffled_rows


def reference_fingerprint(text, width=3) -> int:
    words = samples.spaced_words(samples.lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(doc_fingerprints, max_distance=3):
    """Return (ID, fingerprint, minimum ID in the component) rows using breadth-first search."""
    component_ids = {}
    for doc_id, start in sorted(
        doc_fingerprints, key=lambda row: samples.place(row[0])
    ):
        queue = [] if start in component_ids else [start]
        component_ids.setdefault(start, doc_id)
        for current in queue:
            for _, other in doc_fingerprints:
                if (
                    other not in component_ids
                    and (current ^ other).bit_count() <= max_distance
                ):
                    component_ids[other] = doc_id
                    queue.append(other)
    return [(doc_id, value, component_ids[value]) for doc_id, value in doc_fingerprints]


def collect_unsigned_fingerprints(groups):
    return [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in groups.collect()
    ]


def test_golay_code_is_perfect_and_words_have_one_or_six_nearby_codewords():
    patterns = _golay._build_error_patterns()
    assert np.bitwise_count(patterns[:, 0]).max() == 3 and patterns[:, 0].min() == 0
    assert np.bincount((patterns >= 0).sum(axis=1)).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1771,
    ]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
@pytest.mark.parametrize(
    "centre", [0, -1, 0x1234_5678_9ABC_DEF1, -0x7EDC_BA98_7654_3217]
)
def test_every_error_pattern_produces_a_shared_key(centre, max_distance):
    error_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), max_distance)
    ]
    query = np.array([centre])
    neighbours = query ^ np.array(error_masks, np.uint64).view(np.int64)
    matched = set()
    for home_only in (True, False):
        keys, fingerprints = _golay.compute_fuzzy_keys(
            neighbours, max_distance, home_only
        )
        matched |= set(
            fingerprints[
                np.isin(
                    keys,
                    _golay.compute_fuzzy_keys(query, max_distance, not home_only)[0],
                )
            ]
        )
    assert matched == set(neighbours)


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_chains_and_dense_clusters_match_brute_force(
    spark, like_a_cluster, monkeypatch, max_distance
):
    rng, values = random.Random(max_distance), []
    for chained in (True, False) * 4:
        centre = rng.getrandbits(64)
        for _ in range(60):
            values.append(
                centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            )
            centre = values[-1] if chained else centre
    doc_fingerprints = list(zip(rng.sample(range(10_000), len(values)), values))
    # Parse each text as a decimal fingerprint instead of hashing it.
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: col(text).cast("long"))
    docs = make_documents_df(
        spark,
        [(doc_id, str((v + 2**63) % 2**64 - 2**63)) for doc_id, v in doc_fingerprints],
    )
    groups = simhash.find_near_duplicate_groups(
        docs, max_distance=max_distance, cell_size=4
    )
    assert_same_rows(
        collect_unsigned_fingerprints(groups),
        reference_connected_components(doc_fingerprints, max_distance),
    )


@pytest.fixture
def written_fingerprints(monkeypatch):
    """Patch SimHash to parse each text as a decimal fingerprint instead of hashing it."""
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: col(text).cast("long"))


@pytest.mark.usefixtures("written_fingerprints")
def test_fingerprints_are_shuffled_per_bucket_not_per_key(spark):
    docs = spark.range(2000).select(
        col("id").alias("doc_id"), xxhash64("id").alias("text")
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: simhash.find_near_duplicate_groups(docs))
        <= 16 * 2000
    )


@pytest.mark.usefixtures("written_fingerprints")
def test_unique_rows_get_group_ids_without_a_shuffle(spark, configure, capsys):
    configure({BROADCAST_LIMIT_SETTING: "10000"})
    docs = spark.range(2000).select(
        col("id").alias("doc_id"), xxhash64("id").alias("text")
    )
    simhash.find_near_duplicate_groups(docs).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_dense_cluster_is_split_into_small_blocks_covering_all_pairs(spark):
    fingerprints = [
        sum(1 << bit for bit in bits) for bits in combinations(range(11), 3)
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    blocks = [
        row.members
        for row in simhash._build_candidate_blocks(
            fingerprints_df, 3, cell_size=8, n_tasks=8
        ).collect()
    ]
    assert max(map(len, blocks)) < len(fingerprints) / 4
    candidate_pairs = {
        pair for members in blocks for pair in combinations(sorted(members), 2)
    }
    assert candidate_pairs == set(combinations(sorted(fingerprints), 2))


@pytest.mark.usefixtures("written_fingerprints")
def test_null_and_duplicate_ids_in_singletons_and_groups(spark):
    doc_fingerprints = [
        (None, 0xFF),
        (None, 0xFF00),
        (None, 0xFF01),
        (None, 0),
        (7, 1),
        (7, 1),
    ]
    doc_fingerprints += [(7, 0xFF << 32), (3, 0xFF << 48), (3, 0xFF << 48), (9, 2**63)]
    docs = make_documents_df(
        spark,
        [(doc_id, str((v + 2**63) % 2**64 - 2**63)) for doc_id, v in doc_fingerprints],
    )
    assert_same_rows(
        collect_unsigned_fingerprints(simhash.find_near_duplicate_groups(docs)),
        reference_connected_components(doc_fingerprints),
    )


def test_edge_case_rows(spark):
    documents = [
        *samples.make_edge_case_documents(),
        (1, "two WORDS"),
        (2, "Two\nwords "),
        (3, "a b c d"),
    ]
    docs = samples.with_clashing_columns(make_documents_df(spark, documents))
    expected = reference_connected_components(
        [(i, reference_fingerprint(text)) for i, text in documents]
    )
    assert_same_rows(
        collect_unsigned_fingerprints(simhash.find_near_duplicate_groups(docs)),
        expected,
    )


def test_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    expected = [(2, long_text + " end"), (4, "alone"), (6, None), (None, "no id")]
    duplicates = [
        (3, long_text),
        (None, long_text),
        (4, "alone"),
        (7, ""),
        (None, "no id"),
    ]
    docs = samples.with_clashing_columns(
        make_documents_df(spark, expected + duplicates)
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
    samples.assert_columns_preserved(deduplicated)


def test_empty_tables_and_unsupported_max_distance(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_groups(make_documents_df(spark, []), max_distance=4)


def test_job_matches_reference(spark, realistic):
    documents = samples.read_stored_rows(realistic, "documents", "doc_id", "text")
    groups = reference_connected_components(
        [(i, reference_fingerprint(text)) for i, text in documents]
    )
    expected = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in groups
    ]
    assert_same_rows(jobs.simhash_groups(spark, realistic), expected)
