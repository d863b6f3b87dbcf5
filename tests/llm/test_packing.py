from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.corpus import WORD_TOKENIZER
from candlemill.llm.packing import assemble_sequences, pack_documents
from candlemill.llm.packing_plan import (
    build_linear_groups,
    plan_packing,
    solve_configurations,
)
from candlemill.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
)


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Assert that (sequence, offset, length) placements are contiguous and fit ``capacity``, then count sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def pack_and_count_sequences(lengths, capacity: int, **options) -> int:
    plan = plan_packing(
        np.bincount(np.array(lengths, int), minlength=capacity + 1), **options
    )
    num_sequences = validate_and_count_sequences(
        zip(*plan.place(np.arange(len(lengths))), sorted(lengths, reverse=True)),
        capacity,
    )
    assert num_sequences == plan.sequences
    return num_sequences


def best_fit_decreasing(lengths, capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return len(remaining_capacities)


def test_linear_groups_have_equal_cardinality_and_round_up():
    counts = np.bincount([9, 8, 8, 8, 7, 6, 5, 5, 5, 5, 5, 5, 5, 4])
    assert build_linear_groups(counts, 5) == {
        9: [[9, 1], [8, 2]],
        8: [[8, 1], [7, 1], [6, 1]],
        5: [[5, 3], [5, 3], [5, 1], [4, 1]],
    }


def test_linear_program_finds_known_optimum():
    # The cutting-stock example from Chvatal's "Linear Programming".
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    configurations, usage_counts = solve_configurations(sizes, demand, 100)
    assert (
        usage_counts.sum() == pytest.approx(452.25)
        and (configurations @ sizes <= 100).all()
    )
    np.testing.assert_allclose(usage_counts @ configurations, demand, rtol=1e-6)


def test_configuration_lp_outperforms_best_fit_on_adversarial_input():
    lengths = [510] * 60 + [270] * 60 + [260] * 60 + [230] * 120
    assert (
        pack_and_count_sequences(lengths, 1000, small_share=0.2),
        best_fit_decreasing(lengths, 1000),
    ) == (90, 110)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 60), max_size=150),
    st.integers(1, 20),
    st.sampled_from([0, 0.1, 1 / 3]),
)
def test_plan_always_produces_valid_packing(lengths, groups, small_share):
    assert pack_and_count_sequences(
        lengths, 60, groups=groups, small_share=small_share
    ) <= len(lengths)


@given(st.lists(st.integers(1, 60), max_size=150))
def test_small_pieces_use_best_fit_decreasing(lengths):
    assert pack_and_count_sequences(lengths, 60, small_share=1) == best_fit_decreasing(
        lengths, 60
    )


def test_plan_size_and_padding_stay_small_for_billions_of_pieces():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    counts = np.bincount(lengths, minlength=2049) * 1_000_003
    plan = plan_packing(counts)
    assert (
        len(plan.times) < 50_000
        and plan.sequences < 1.002 * (counts @ np.arange(2049)) / 2048
    )


def test_packing_splits_only_oversized_documents_and_preserves_tokens(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a " * 255),
        (21, "a " * 256),
        *((100 + i, generate_text(i, i)) for i in range(90)),
    ]
    pieces = pack_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(WORD_TOKENIZER),
        0,
        capacity=256,
    )
    actual = pieces.collect()
    encoded = [(doc_id, reference_token_ids(text, 0)) for doc_id, text in rows]
    expected = [
        (doc_id, start // 256, start, ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    assert to_multiset(
        (row.doc_id, row.piece, row.start, unpack_token_ids(row.ids)) for row in actual
    ) == to_multiset(expected)
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 256
    )
    assert num_sequences <= best_fit_decreasing([row.length for row in actual], 256) + 1

    sequences = assemble_sequences(pieces).collect()
    spans = [
        (span, unpack_token_ids(row.ids)) for row in sequences for span in row.spans
    ]
    unpacked = [
        (span.doc_id, span.piece, ids[span.offset : span.offset + span.length])
        for span, ids in spans
    ]
    assert len(sequences) == num_sequences and to_multiset(unpacked) == to_multiset(
        (doc_id, piece, ids) for doc_id, piece, _, ids in expected
    )
