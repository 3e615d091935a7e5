from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from foldwise.llm import jobs
from foldwise.llm.components import find_component_roots, build_spanning_edges
from foldwise.llm.simhash import SimHash, drop_near_duplicates, find_near_duplicates
from foldwise.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_documents,
    make_shingles,
    with_conflicting_columns,
)
from tests.support.tables import collect_tuples

ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *(
        (100 + n, f"{generate_text(300, n % 3)} {generate_text(n % 5, n)}")
        for n in range(60)
    ),
    *(
        (200, generate_text(150_000, 9)),
        (201, generate_text(150_000, 9).upper() + " tail"),
        (202, "É"),
        (203, "é"),
    ),
    *(
        (300, "twice"),
        (300, "twice"),
        (300, "same id"),
        (None, "TWICE"),
        (None, "no id"),
    ),
]


def compute_reference_simhash(text) -> int:
    shingles = make_shingles((text or "").encode().lower().decode(), 3)
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def expected_groups(rows) -> list[tuple]:
    fingerprints = np.array(
        [compute_reference_simhash(text) for _, text in rows], np.uint64
    )
    adjacency, labels = np.bitwise_count(
        fingerprints[:, None] ^ fingerprints
    ) <= 3, np.arange(len(rows))
    while (
        (next_labels := np.where(adjacency, labels, len(rows)).min(1)) < labels
    ).any():
        labels = next_labels
    member_ids = [
        [rows[n][0] for n in np.flatnonzero(labels == label) if rows[n][0] is not None]
        for label in labels
    ]
    return sorted(
        (
            (row[0], int(fingerprint), min(ids, default=None))
            for row, fingerprint, ids in zip(rows, fingerprints, member_ids)
        ),
        key=repr,
    )


def test_groups_match_all_pairs_comparison(any_spark):
    actual = find_near_duplicates(
        with_conflicting_columns(documents(any_spark, ROWS)), SimHash(bucket_size=2)
    ).collect()
    assert sorted(
        (
            (doc_id, fingerprint % 2**64, keep_id)
            for doc_id, fingerprint, keep_id in actual
        ),
        key=repr,
    ) == expected_groups(ROWS)


def test_deduplication_keeps_one_row_per_group(any_spark):
    docs = with_conflicting_columns(documents(any_spark, ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = collect_tuples(deduplicated_df.select("doc_id", "text"))
    assert set(actual) <= set(ROWS)
    assert {doc_id for doc_id, _ in actual} == {
        keep_id for _, _, keep_id in expected_groups(ROWS)
    }
    assert [row for row in actual if row[0] in (300, None)] == [
        (300, "same id"),
        (300, "twice"),
        (None, "no id"),
    ]


def test_shuffles_texts_only_when_dropped_keys_exceed_broadcast_limit(
    spark, tight_spark
):
    rows = [(n, generate_text(50, n % 4)) for n in range(100)]
    for session, is_shuffled in ((spark, False), (tight_spark, True)):
        deduplicated_df = drop_near_duplicates(documents(session, rows))
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
        assert ("hashpartitioning" in plan, "BroadcastExchange" in plan) == (
            is_shuffled,
            not is_shuffled,
        )
        assert collect_tuples(deduplicated_df) == rows[:4]


@pytest.mark.parametrize(("distance", "segments"), [(0, 2), (3, 2), (3, 4), (7, 3)])
def test_index_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(900)
    ]
    fingerprints = np.unique(
        np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
    )
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    fingerprints_df = create_local_table(
        spark, [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    actual = (
        SimHash(max_distance=distance, segments=segments, bucket_size=16)
        .neighbours(fingerprints_df)
        .collect()
    )
    neighbour_pairs = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1)
    )
    expected = {
        frozenset((signed_fingerprints[a], signed_fingerprints[b]))
        for a, b in neighbour_pairs
    }
    assert {
        frozenset((row.node, neighbour))
        for row in actual
        for neighbour in row.neighbours
    } == expected


def test_finds_component_roots_of_random_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *((max(pair), min(pair)) for pair in zip(chain, chain[1:])),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    roots = dict(
        find_component_roots(
            create_local_table(spark, edges, "node long, parent long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_spanning_edges_reduce_clique_to_star_graph(spark):
    clique_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS node", "sequence(0L, 199L) AS neighbours"
    )
    assert sorted(map(tuple, build_spanning_edges(clique_df).collect())) == [
        (node, 0) for node in range(1, 200)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_tuples(find_near_duplicates(documents(spark, rows))) == [
        (1, 0, 1)
    ] * len(rows)
    assert collect_tuples(drop_near_duplicates(documents(spark, rows))) == rows


def test_job_matches_all_pairs_comparison(spark, corpus_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", keep_id)
        for doc_id, fingerprint, keep_id in expected_groups(read_documents(corpus_dir))
    ]
    assert collect_tuples(jobs.document_near_duplicates(spark, corpus_dir)) == expected
