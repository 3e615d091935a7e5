from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from foldwise.llm import jobs, term_counts
from foldwise.llm.pattern_tree import PrefixTree
from foldwise.llm.source_divergence import SourceProfiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_distributed_df,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_table, run_sql, collect_tuples

SCHEMA = "lang string, source string, text string"


def terms_of(text: str | None) -> list[str]:
    return [
        term.encode().lower().decode()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def compute_reference_divergence(
    rows, min_documents: int, top_k: int, scale: int = 10**9
) -> tuple[list[tuple], list[tuple]]:
    """Compute pairwise source distances and typical terms by brute force from dense term distributions."""
    docs_by_lang = defaultdict(lambda: defaultdict(list))
    for lang, source, text in rows:
        docs_by_lang[lang or ""][source or ""].append(terms_of(text))
    distances, typical_terms = [], []
    for lang, docs_by_source in docs_by_lang.items():
        lang_docs = [terms for docs in docs_by_source.values() for terms in docs]
        vocabulary = [
            term
            for term, n in Counter(t for terms in lang_docs for t in set(terms)).items()
            if n >= min_documents
        ]

        def compute_distribution(docs: list[list[str]]) -> dict[str, int]:
            counts = Counter(term for terms in docs for term in terms)
            total = sum(counts[term] + 5 for term in vocabulary)
            return {
                term: 1 + scale * (counts[term] + 5) // total for term in vocabulary
            }

        def rank_by_score(source: str, scores: dict[str, int]) -> list[tuple]:
            sorted_items = sorted(
                scores, key=lambda item: (-scores[item], item.encode())
            )
            return [
                (lang, source, item, scores[item], rank)
                for rank, item in enumerate(sorted_items, start=1)
            ]

        lang_dist, source_dists = compute_distribution(lang_docs), {
            source: compute_distribution(docs)
            for source, docs in docs_by_source.items()
        }
        for source, source_dist in source_dists.items():
            other_dists = {
                other: other_dist
                for other, other_dist in source_dists.items()
                if other != source
            }
            distances += rank_by_score(
                source,
                {
                    other: sum(abs(source_dist[t] - other_dist[t]) for t in vocabulary)
                    for other, other_dist in other_dists.items()
                },
            )
            source_terms = {term for terms in docs_by_source[source] for term in terms}
            excess = {
                term: source_dist[term] - lang_dist[term]
                for term in vocabulary
                if term in source_terms and source_dist[term] > lang_dist[term]
            }
            typical_terms += rank_by_score(source, excess)[:top_k]
    return sorted(distances, key=repr), sorted(typical_terms, key=repr)


def make_random_corpus(n_rows: int) -> list[tuple]:
    rng = random.Random(0)
    words = ["".join(rng.choices("abCDé中😀", k=rng.randint(1, 4))) for _ in range(300)]
    weights = [1 / (rank + 1) for rank in range(len(words))]
    sources = (
        ["hot"] * 12
        + [f"site {number}" for number in range(20)]
        + [None, "", "ｚ", "😀"]
    )
    texts = (
        rng.choice(" ,1_\n").join(rng.choices(words, weights, k=rng.randrange(30)))
        for _ in range(n_rows)
    )
    return [
        (rng.choice(["en", "en", "de", None]), rng.choice(sources), text)
        for text in texts
    ]


def test_rows_with_common_prefix_share_tree_path():
    rows = [[0, 1, 2], [0, 1, 3], [1, 2], [0], []]
    multiplicities = [2, 3, 1, 4, 9]
    tree = PrefixTree.of(
        np.array(sum(rows, [])),
        np.array(list(map(len, rows))),
        np.array(multiplicities),
    )
    assert sorted(zip(tree.item, tree.weight)) == [
        (0, 9),
        (1, 1),
        (1, 5),
        (2, 1),
        (2, 2),
        (3, 3),
    ]
    cooccurrences = [
        (tree.item[ancestor], tree.item[node], tree.weight[node])
        for pairs in tree.lineages()
        for node, ancestor in zip(*pairs)
    ]
    assert sorted(cooccurrences) == [
        (0, 1, 5),
        (0, 2, 2),
        (0, 3, 3),
        (1, 2, 1),
        (1, 2, 2),
        (1, 3, 3),
    ]


def test_partial_counts_sum_correctly_when_flushed_early(monkeypatch):
    monkeypatch.setattr(term_counts, "SLICE_BYTES", 200)
    monkeypatch.setattr(term_counts, "MAX_HELD_COUNTS", 100)
    rows = [
        (lang or "", source or "", text)
        for lang, source, text in make_random_corpus(200)
    ]
    actual_counts = Counter()
    input_batch = pa.record_batch(
        list(map(list, zip(*rows))), ["lang", "source", "text"]
    )
    for batch in term_counts._count_partition([input_batch]):
        for row in batch.to_pylist():
            actual_counts[row["lang"], row["source"], row["term"]] += row["n"]
    assert actual_counts == Counter(
        (lang, source, term) for lang, source, text in rows for term in terms_of(text)
    )


def test_edge_case_corpus_matches_reference_implementation(any_spark):
    rows = make_random_corpus(500)
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS] * 3 + rows[:10]
    rows += [
        ("en", "silent", "12 34"),
        ("en", "mute", None),
        ("de", "long", "ab Cd " * 800_000),
    ]
    rows += [("termless", source, source) for source in ("one", "two", "three")] + [
        ("lonely", "only", "word")
    ] * 3
    docs = with_conflicting_columns(
        create_distributed_df(any_spark, rows, SCHEMA)
    ).selectExpr("*", "1 AS term", "2 AS group", "3 AS n")
    profiles = SourceProfiles.of(docs, min_documents=3)
    assert (
        collect_tuples(profiles.distances()),
        collect_tuples(profiles.typical_terms(4)),
    ) == compute_reference_divergence(rows, 3, 4)


def test_distributions_are_exact_when_products_exceed_64_bits(spark):
    rows = make_random_corpus(100)
    profiles = SourceProfiles.of(
        create_distributed_df(spark, rows, SCHEMA), min_documents=2, scale=10**18
    )
    assert (
        collect_tuples(profiles.distances()),
        collect_tuples(profiles.typical_terms()),
    ) == compute_reference_divergence(rows, 2, 50, 10**18)


def test_empty_input_returns_no_rows(spark):
    profiles = SourceProfiles.of(create_distributed_df(spark, [], SCHEMA))
    assert not profiles.distances().collect() and not profiles.typical_terms().collect()


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, jobs.get_reference_sql("document_source_divergence"))
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_same_table(
        jobs.document_source_divergence(spark, corpus_dir).toArrow(), expected
    )
