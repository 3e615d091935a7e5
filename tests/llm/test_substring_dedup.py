from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from foldwise.llm import jobs, substring_dedup
from foldwise.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    capture_return_values,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_table, run_sql, collect_tuples


def expected_rows(rows, window_size: int) -> list[tuple]:
    def sliding_windows(words):
        return (
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        )

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(sliding_windows(split_words(text)), doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            n
            for n, window in enumerate(sliding_windows(words))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for n, w in enumerate(words) if n not in removed),
            )
        )
    return sorted(results, key=repr)


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 21])
def test_difference_cover_has_common_offset_for_any_two_positions(period):
    cover = difference_cover(period)
    for a in range(period):
        for b in range(period):
            assert any(
                (a + offset) % period in cover and (b + offset) % period in cover
                for offset in range(period)
            )


def test_detects_single_window_passage_at_every_alignment(spark):
    rows = []
    for case, (first_offset, second_offset, n_words) in enumerate(
        (a, b, n) for a in range(7) for b in range(7) for n in (12, 13)
    ):
        passage = generate_text(n_words, case)
        rows.append((case, f"{generate_text(first_offset, 1000 + case)} {passage}"))
        rows.append(
            (500 + case, f"{generate_text(second_offset, 2000 + case)}\n{passage}")
        )
    actual = collect_tuples(remove_repeated_passages(documents(spark, rows)))
    assert actual == expected_rows(rows, 13)
    assert sum(row[2] for row in actual) == 49 * 13


@pytest.mark.parametrize(("size", "period"), [(13, 7), (9, 3), (7, 7), (1, 1)])
def test_matches_brute_force_window_comparison(any_spark, size, period):
    rng = random.Random(size)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *(
            (
                rng.randint(-(2**62), 2**62),
                " ".join(rng.choices("aé", k=rng.randint(0, 60))),
            )
            for _ in range(80)
        ),
        *(
            (
                100 + n,
                f"{generate_text(n % 9, n)} {generate_text(30, 0)} {generate_text(5, -n)}",
            )
            for n in range(90)
        ),
        *((200, "la " * 400_000), (201, "la " * 20), (202, generate_text(40, 77) * 2)),
        *(
            (300, generate_text(20, 3)),
            (300, generate_text(20, 3)),
            (300, generate_text(30, 0)),
            (None, generate_text(30, 0)),
            (None, generate_text(40, 77)),
        ),
    ]
    actual_df = remove_repeated_passages(
        with_conflicting_columns(documents(any_spark, rows)), size, period
    )
    assert collect_tuples(actual_df) == expected_rows(rows, size)


def test_texts_sharing_an_id_join_only_their_own_matches(spark, monkeypatch):
    joined_dfs = capture_return_values(monkeypatch, substring_dedup, "_with_keys")
    rows = [
        (doc_id, f"{generate_text(20, n)} {generate_text(15, 999)}")
        for n in range(100)
        for doc_id in (10 * n, 505)
    ]
    assert collect_tuples(
        remove_repeated_passages(documents(spark, rows))
    ) == expected_rows(rows, 13)
    assert all(df.agg(F.max(F.size("keys"))).first()[0] <= 35 for df in joined_dfs)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch, doc_id):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_dfs = capture_return_values(monkeypatch, substring_dedup, "_with_keys")
    rows = [(doc_id, generate_text(20, 0))] * 640 + [(1, generate_text(15, 0))]
    assert collect_tuples(
        remove_repeated_passages(documents(session, rows))
    ) == expected_rows(rows, 13)
    assert joined_dfs[-1].groupBy(spark_partition_id()).count().agg(
        F.max("count")
    ).first()[0] < 0.6 * len(rows)


def test_texts_are_shuffled_once(tight_spark, corpus_dir):
    deduplicated_df = jobs.document_repeated_passages(tight_spark, corpus_dir)
    deduplicated_df.collect()
    assert re.search(r"ReusedExchange \[[^]]*text#", get_physical_plan(deduplicated_df))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, jobs.get_reference_sql("document_repeated_passages"))
    assert_same_table(
        jobs.document_repeated_passages(spark, corpus_dir).toArrow(), expected
    )
