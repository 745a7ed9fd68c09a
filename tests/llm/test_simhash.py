"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from spindlebook.llm.queries import near_copies
from spindlebook.llm.simhash import BUCKET_KEY, SHINGLES_PER_BATCH, SimHash, fingerprint
from tests.llm.corpus import (
    ascii_words,
    make_documents,
    generate_prose,
    query_duckdb,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, frame, collect_tuples


def reference_fingerprint(text):
    words = [word.encode().lower() for word in ascii_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_near_duplicate_pairs(fingerprints):
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    return [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)
    ]


@pytest.fixture(scope="module")
def crowded_fingerprints():
    """Return random fingerprints, chains with Hamming distance 3 or 4 per step, and one dense cluster."""
    rng = random.Random(5)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(600):
        values.append(flip_random_bits(values[-1], rng.choice([3, 3, 3, 4])))
    values += [flip_random_bits(values[3], rng.randint(1, 5)) for _ in range(600)]
    return sorted({value - (value >> 63 << 64) for value in values})


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "a B",
        "É é\xa0x\x0by z",
        "a b c " * 5,
        generate_prose(1, SHINGLES_PER_BATCH + 9),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("cell_size", [64, 2000])
def test_links_produce_same_components_as_all_pairs_comparison(
    spark, crowded_fingerprints, cell_size
):
    df = frame(
        spark, "fingerprint bigint", [(value,) for value in crowded_fingerprints]
    )
    edges = collect_tuples(SimHash(cell_size=cell_size).links(df))
    pairs = find_near_duplicate_pairs({value: value for value in crowded_fingerprints})
    assert reference_connected_components(
        crowded_fingerprints, edges
    ) == reference_connected_components(crowded_fingerprints, pairs)


def test_buckets_do_not_exceed_cell_size(spark, crowded_fingerprints):
    df = frame(
        spark, "fingerprint bigint", [(value,) for value in crowded_fingerprints]
    )
    bucket_sizes = SimHash(cell_size=128).cells(df).groupBy(*BUCKET_KEY).count()
    assert max(collect_tuples(bucket_sizes, "count")) <= (128,)


def test_corpus_near_duplicates_match_brute_force(spark, small_dir):
    docs = query_duckdb(small_dir, "FROM documents").to_pylist()
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert collect_tuples(near_copies(spark, small_dir)) == expected


def test_edge_case_rows_are_clustered_and_deduplicated_per_component(spark):
    text = generate_prose(2, 5000)
    rows = [
        (None, "alone"),
        (None, text),
        (3, None),
        (4, " "),
        *[(7, text + " more")] * 2,
        (9, text.upper()),
    ]
    docs = with_clashing_columns(make_documents(spark, *rows))
    components = collect_tuples(SimHash().components(docs), "doc_id", "component_id")
    assert components == [
        (None, None),
        (None, 7),
        (3, 3),
        (4, 3),
        (7, 7),
        (7, 7),
        (9, 7),
    ]
    expected = with_clashing_columns(make_documents(spark, rows[0], rows[2], rows[4]))
    assert_tables_equal(
        SimHash().keep_one_per_component(docs).toArrow(), expected.toArrow()
    )


def test_handles_empty_input_and_rejects_too_small_cell_size(spark):
    assert SimHash().components(make_documents(spark)).isEmpty()
    with pytest.raises(ValueError, match="cell"):
        SimHash(cell_size=7)
