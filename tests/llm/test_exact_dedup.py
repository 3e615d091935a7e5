from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from foldwise.llm import exact_dedup, jobs
from foldwise.llm.exact_dedup import (
    drop_duplicates,
    find_duplicates,
    fold_case_and_space,
)
from foldwise.llm.hot_keys import SaltingPlan
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    digest,
    documents,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_table, run_sql, collect_tuples

LONG_TEXT = "x" * 2_000_000
ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *(
        (
            100 + n,
            "a third of all rows" if n % 3 == 0 else f"the same leading bytes {n % 70}",
        )
        for n in range(300)
    ),
    *((500, LONG_TEXT + "a"), (501, LONG_TEXT + "b"), (502, LONG_TEXT + "a")),
    *(
        (600, "twice"),
        (600, "twice"),
        (600, "same id"),
        (None, "twice"),
        (None, "no id"),
        (None, "no id"),
    ),
]


def expected_duplicates(rows, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), digest(text)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_reference_implementation(spark, keep, choose):
    result_df = find_duplicates(with_conflicting_columns(documents(spark, ROWS)), keep)
    assert collect_tuples(result_df) == sorted(
        expected_duplicates(ROWS, choose), key=repr
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        exact_dedup.F, "xxhash64", lambda column: original_xxhash64(column) % 2
    )
    assert collect_tuples(find_duplicates(documents(spark, ROWS))) == sorted(
        expected_duplicates(ROWS, min), key=repr
    )


def test_deduplicating_on_normalised_text_preserves_original_row(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, " Big  Cat"), (2, "big cat\n"), (3, None), (3, None)])
    )
    deduplicated_df = drop_duplicates(docs, normalise=fold_case_and_space)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df) == [
        (1, " Big  Cat", *CONFLICTING_COLUMN_NAMES),
        (3, None, *CONFLICTING_COLUMN_NAMES),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicates(documents(spark, [])).count()
        == drop_duplicates(documents(spark, [])).count()
        == 0
    )


def test_salting_splits_hot_key_into_small_buckets(spark):
    skewed_df = spark.range(9000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    salting_plan = SaltingPlan.even(skewed_df, "key")
    assert [row.key for row in salting_plan.heavy.collect()] == [-1]
    assert (
        salting_plan.deal(skewed_df, by="id")
        .groupBy("key", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 9000 / 8
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicates_with_same_id_are_salted_and_only_one_is_kept(spark, doc_id):
    docs = spark.range(0, 640, 1, 16).select(
        lit(doc_id).cast("long").alias("doc_id"), lit("again").alias("text")
    )
    salt_counts_df = (
        SaltingPlan.even(docs, "text").deal(docs, by="doc_id").groupBy("slice").count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] <= 640 / 4
    result_counts_df = (
        find_duplicates(docs).groupBy("keep_id", "group_size", "kept").count()
    )
    assert collect_tuples(result_counts_df) == [
        (doc_id, 640, False, 639),
        (doc_id, 640, True, 1),
    ]


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, jobs.get_reference_sql("document_exact_copies"))
    assert_same_table(jobs.document_exact_copies(spark, corpus_dir).toArrow(), expected)
