from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import jobs, packing
from foldwise.llm.packing import assemble_sequences, pack_documents
from foldwise.llm.packing_plan import plan_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_documents,
    capture_return_values,
    with_conflicting_columns,
)
from tests.support.tables import collect_tuples


def assert_packed(pieces, rows, tokenizer, capacity: int) -> None:
    """Assert that each piece appears once and sequences are contiguous, within capacity and near-minimal in number."""
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    assert Counter(row[:5] for row in pieces) == Counter(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= math.ceil(
        1.005 * sum(sequence_lengths.values()) / capacity
    )


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 4)))
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for lengths, num_sequences in plan_sequences(histogram, 40):
        assert sum(lengths) <= 40 and num_sequences > 0
        for length in lengths:
            assigned_counts[length] += num_sequences
    assert assigned_counts == histogram


@pytest.mark.parametrize(
    ("histogram", "expected"),
    [
        ({60: 2, 40: 2, 39: 1}, {(60, 40): 2, (39,): 1}),
        ({51: 6, 27: 6, 26: 6, 23: 12}, {(51, 26, 23): 6, (27, 27, 23, 23): 3}),
        ({55: 1, 44: 1, 20: 1, 14: 1, 11: 1}, {(55, 20, 14, 11): 1, (44,): 1}),
        ({60: 1, 20: 1, 30: 1}, {(60, 30): 1, (20,): 1}),
        ({70: 4, 25: 4}, {(70, 25): 4}),
    ],
    ids=[
        "single",
        "pairs beat best fit",
        "triple",
        "no second piece to make the pair",
        "short pieces join long ones",
    ],
)
def test_plan_fills_remaining_capacity_exactly_when_possible(histogram, expected):
    assert dict(plan_sequences(histogram, 100)) == expected


def test_packs_edge_case_documents_regardless_of_input_order(
    spark, tokenizer_file, tokenizer
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 20),
        *((200 + n, generate_text(n % 40, n)) for n in range(200)),
        (900, generate_text(20_000, 0)),
    ]
    rows += [
        (901, "a " * 63),
        (902, "a " * 64),
        (7, "twice"),
        (7, "twice"),
        (None, "no id"),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file, 1, 64
    )
    assert_packed(packed_df.collect(), rows, tokenizer, 64)
    assert collect_tuples(
        pack_documents(documents(spark, rows[::-1]), tokenizer_file, 1, 64)
    ) == collect_tuples(packed_df)


def test_heavily_duplicated_row_is_ranked_across_multiple_ranges(
    spark, tokenizer_file, tokenizer, monkeypatch
):
    range_partitionings = capture_return_values(monkeypatch, packing, "_in_ranges")
    rows = [(7, "a b c")] * 600 + [(100 + n, "a " * (n % 9)) for n in range(200)]
    packed_df = pack_documents(documents(spark, rows), tokenizer_file, 1, 64)
    assert_packed(packed_df.collect(), rows, tokenizer, 64)
    assert (
        max(
            Counter(
                (row.length, row["_ordered_range"])
                for row in range_partitionings[0].table.collect()
            ).values()
        )
        <= 800 / 8
    )
    assert collect_tuples(
        pack_documents(documents(spark, rows[::-1]), tokenizer_file, 1, 64)
    ) == collect_tuples(packed_df)


def test_assembled_sequences_contain_pieces_at_recorded_offsets(spark, tokenizer_file):
    docs = documents(spark, [(n, generate_text(n, n)) for n in range(40)])
    pieces_df = pack_documents(docs, tokenizer_file, 1, 50, with_ids=True)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(pieces_df).collect()
    }
    for row in pieces_df.collect():
        assert (
            zlib.crc32(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            )
            == row.ids_crc32
        )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file, 1).count() == 0


def test_job_packs_corpus_efficiently(spark, corpus_dir, tokenizer):
    assert_packed(
        jobs.document_packing(spark, corpus_dir).collect(),
        read_documents(corpus_dir),
        tokenizer,
        4096,
    )


def test_plans_are_near_optimal_and_outperform_best_fit():
    def count_optimal_bins(lengths: list[int], gaps: tuple[int, ...] = ()) -> int:
        if not lengths:
            return len(gaps)
        first, rest = lengths[0], lengths[1:]
        candidate_bins = {gaps.index(gap) for gap in gaps if gap >= first}
        placements = [
            (*gaps[:index], gaps[index] - first, *gaps[index + 1 :])
            for index in candidate_bins
        ]
        return min(
            count_optimal_bins(rest, placement)
            for placement in [*placements, (*gaps, 20 - first)]
        )

    def count_best_fit_bins(lengths: list[int]) -> int:
        gaps = []
        for length in lengths:
            best_gap = min((gap for gap in gaps if gap >= length), default=None)
            gaps.append(
                (20 if best_gap is None else gaps.pop(gaps.index(best_gap))) - length
            )
        return len(gaps)

    cases = np.sort(np.random.default_rng(0).integers(3, 11, (150, 8)))[
        :, ::-1
    ].tolist()
    planned_counts = np.array(
        [
            sum(pattern.copies for pattern in plan_sequences(Counter(lengths), 20))
            for lengths in cases
        ]
    )
    optimal_counts = np.array(list(map(count_optimal_bins, cases)))
    assert (
        set(planned_counts - optimal_counts) <= {0, 1}
        and (planned_counts == optimal_counts).mean() > 0.95
    )
    assert planned_counts.sum() < sum(map(count_best_fit_bins, cases))
