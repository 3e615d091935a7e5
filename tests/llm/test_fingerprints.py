from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from foldwise.llm import jobs
from foldwise.llm.fingerprints import BottomKSketcher, sketch_to_hex, with_fingerprints
from foldwise.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    get_physical_plan,
    generate_text,
    read_documents,
    make_shingles,
    create_distributed_df,
    with_conflicting_columns,
)
from tests.support.tables import collect_tuples


def estimates(spark, sketcher: BottomKSketcher, pairs) -> list[tuple]:
    pairs_df = create_distributed_df(spark, pairs, "a string, b string")
    sketches_df = pairs_df.select(
        sketcher.sketch("a").alias("a"), sketcher.sketch("b").alias("b")
    )
    metrics = (
        sketcher.resemblance("a", "b"),
        sketcher.containment("a", "b"),
        sketcher.distinct_shingles("a"),
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def compute_exact_similarity(left_text, right_text) -> tuple:
    a = set(make_shingles(left_text, 5))
    b = set(make_shingles(right_text, 5))
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a),
    )


def test_estimates_are_exact_for_small_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20, 1),
        generate_text(30, 1),
        generate_text(20, 1).replace(" ", "\n\t"),
        "la " * 10_000,
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimates(spark, BottomKSketcher(), pairs) == [
        compute_exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (generate_text(n, 1), f"{generate_text(12_000, 1)} {generate_text(3000, 2)}")
        for n in (4000, 12_000, 30_000)
    ]
    for actual, pair in zip(estimates(spark, BottomKSketcher(k=1024), pairs), pairs):
        assert actual[:2] == pytest.approx(
            compute_exact_similarity(*pair)[:2], abs=0.05
        )
        assert actual[2] == pytest.approx(compute_exact_similarity(*pair)[2], rel=0.1)


def test_sketch_contains_k_smallest_shingle_hashes(spark):
    text = generate_text(9000, 3)
    shingles_df = create_distributed_df(
        spark,
        [(shingle.split(),) for shingle in set(make_shingles(text, 5))],
        "words array<string>",
    )
    hashes = sorted(
        row[0]
        for row in shingles_df.selectExpr(
            "shiftrightunsigned(xxhash64(words), 1)"
        ).collect()
    )
    for k in (64, 10_000):
        assert (
            with_fingerprints(documents(spark, [(1, text)]), BottomKSketcher(k))
            .first()
            .sketch
            == hashes[:k]
        )


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    words = generate_text(5000, 4).split()
    sketcher = BottomKSketcher()
    chunks = [
        *((1, " ".join(words[start : start + 104])) for start in range(0, 5000, 100)),
        (None, None),
        (2, "one"),
    ]
    expected_df = with_fingerprints(
        documents(spark, [(1, " ".join(words)), (None, ""), (2, "one")])
    )
    merged_df = sketcher.merge_groups(
        with_fingerprints(documents(spark, chunks)), ["doc_id"]
    )
    assert collect_tuples(merged_df) == collect_tuples(
        expected_df.select("doc_id", "sketch")
    )


def test_fingerprinting_preserves_rows_and_other_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    )
    docs = docs.withColumn("sketch", lit(0))
    sketches_df = with_fingerprints(docs)
    assert sketches_df.columns == [*docs.columns, "distinct_shingles"]
    fingerprints = [
        row[0] for row in sketches_df.select(sketch_to_hex("sketch")).collect()
    ]
    assert fingerprints == fingerprints[:1] * 3 and len(fingerprints[0]) == 16
    assert with_fingerprints(documents(spark, [])).count() == 0


def test_sketching_avoids_python_udfs_and_shuffles(spark, corpus_dir):
    sketches_df = with_fingerprints(read_table(spark, corpus_dir, "documents"))
    assert_native_plan(sketches_df)
    assert "Exchange" not in get_physical_plan(sketches_df)


def test_job_shingle_counts_are_exact_below_k_and_approximate_otherwise(
    spark, corpus_dir
):
    rows_by_id = {
        row.doc_id: row
        for row in jobs.document_fingerprints(spark, corpus_dir).collect()
    }
    ratios = []
    for doc_id, text in read_documents(corpus_dir):
        exact_count, row = len(set(make_shingles(text, 5))), rows_by_id.pop(doc_id)
        assert len(row.fingerprint) == 16 * min(exact_count, 64) and (
            exact_count >= 64 or row.distinct_shingles == exact_count
        )
        ratios.append(row.distinct_shingles / exact_count)
    assert not rows_by_id and sum(ratios) / len(ratios) == pytest.approx(1, abs=0.02)
