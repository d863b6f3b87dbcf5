import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm.popcount_grid import PopcountGrid, link_fingerprints
from candlemill.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, setting

UINT64_STRATEGY = st.integers(0, 2**64 - 1)
NEAR_DUPLICATES = [
    (100 + 10 * seed + edit, f"{generate_text(seed, 600)} edit{edit}")
    for seed in range(5)
    for edit in range(6)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *NEAR_DUPLICATES,
    *((1000 + key, "a third of all rows") for key in range(25)),
]


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_hamming_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    groups = reference_components(
        fingerprints, reference_hamming_pairs(set(fingerprints), 3)
    )
    keys = {
        bits: [key for (key, _), other in zip(ROWS, fingerprints) if other in group]
        for bits, group in groups.items()
    }
    return [
        (key, bits, min(set(keys[bits]) - {None}, default=None))
        for (key, _), bits in zip(ROWS, fingerprints)
    ]


def test_near_duplicate_groups_match_brute_force(spark, expected):
    assert any(
        key != min_key and bits != dict(row[:2] for row in expected)[min_key]
        for key, bits, min_key in expected[16:]
    )
    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(spark, ROWS))
    ) == to_multiset(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark, expected):
    documents_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(documents_df)
    rows = to_multiset(deduplicated_df)
    assert deduplicated_df.dtypes == documents_df.dtypes and rows <= to_multiset(
        documents_df
    )
    assert to_multiset(row[:1] for row in rows.elements()) == to_multiset(
        {(min_key,) for _, _, min_key in expected}
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        make_documents_df(spark, [(1, "É\tB")])
        .select(fingerprint() == F.xxhash64(F.lit("É b")))
        .first()[0]
    )


@given(UINT64_STRATEGY, UINT64_STRATEGY, st.sampled_from([2, 4, 8]))
def test_embedding_distance_equals_manhattan_and_lower_bounds_hamming(a, b, width):
    popcounts = [
        [
            (bits >> shift & (1 << width) - 1).bit_count()
            for shift in range(0, 64, width)
        ]
        for bits in (a, b)
    ]
    embedded_a, embedded_b = (
        PopcountGrid(segment_bits=width).embed(np.array([a, b], np.uint64)).tolist()
    )
    assert (
        (embedded_a ^ embedded_b).bit_count()
        == np.abs(np.subtract(*popcounts)).sum()
        <= (a ^ b).bit_count()
    )


@pytest.mark.parametrize(
    "grid",
    [PopcountGrid(3, 2, tile_rows=8), PopcountGrid(4, 8), PopcountGrid(1, 4)],
    ids=str,
)
def test_links_produce_same_connected_components_as_brute_force(spark, grid):
    rng = random.Random(1)

    def flip_random_bits(bits: int, positions: range, count: int) -> int:
        return signed(
            bits ^ sum(1 << position for position in rng.sample(positions, count))
        )

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        flip_random_bits(centre, range(64), count)
        for i, centre in enumerate(centres)
        for count in (0, 1 + i % 5)
    }
    fingerprints |= {flip_random_bits(0, range(0, 64, 4), 8) for _ in range(150)}
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        edges = to_multiset(
            link_fingerprints(
                make_df(spark, "fingerprint long", zip(fingerprints)), grid
            )
        )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_hamming_pairs(fingerprints, grid.distance)
    )
