"""Measure how much the term distributions of a corpus's sources diverge, per language.

A *group* is one (language, source) pair. It assigns each frequent term of the language a smoothed integer ``share``;
all terms absent from the group get the same share, its ``floor``. The distance between two groups is the L1 distance
between their shares. It is computed without building a dense term-by-source matrix:

- The distance from a group to another group's floor depends only on its histogram of shares.
- Those distances need correcting only for terms that occur in both groups. Each term's row of non-zero counts is
  inserted, in source order, into a frequent-pattern tree (FP-tree). Each (node, ancestor) pair then corrects its pair
  of groups once for all terms that share the path.

Corrections are additive over any partitioning of the terms, so each task builds its own trees from a sorted range of
the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from foldwise.functions.sql import aggregate, derive, project
from foldwise.llm.batches import counts_to_offsets
from foldwise.llm.columns import text_or_empty
from foldwise.llm.pattern_tree import PrefixTree, sum_by_group
from foldwise.llm.term_counts import count_frequent_terms
from foldwise.operators.joins import join_lookup
from foldwise.runtime import materialize_parquet

_PAIR_AMOUNT_SCHEMA = "low long, high long, amount long"


@dataclass(frozen=True)
class SourceProfiles:
    """Term distributions by source: the ``groups``, numbered in source order, and the ``shares`` of their terms."""

    groups: DataFrame
    shares: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_documents: int = 30,
        smoothing: int = 5,
        scale: int = 10**9,
        lang_column: str = "lang",
        source_column: str = "source",
        text_column: str = "text",
    ) -> SourceProfiles:
        """Build the profiles by counting all terms in a single pass over the texts.

        A language's vocabulary is the V terms that appear in at least ``min_documents`` of its rows. Given N total
        occurrences of those terms, a term that occurs n times has a share of exactly
        1 + floor(scale * (n + smoothing) / (N + smoothing * V)).

        Null texts, languages and sources are treated as empty strings. A group exists even if it has no terms.
        Duplicate rows are all counted. Each text is loaded in full, so memory use is proportional to its length. Other
        columns are ignored, and empty input produces no groups.
        """
        if smoothing < 1:
            raise ValueError(
                "The smoothing must be at least 1, or a group without terms would have no shares."
            )
        columns = {"lang": lang_column, "source": source_column, "text": text_column}
        texts_df = docs.select(
            *(text_or_empty(column).alias(name) for name, column in columns.items())
        )
        counts_df = materialize_parquet(count_frequent_terms(texts_df, min_documents))

        def share_sql(count_expr: str, total_expr: str) -> str:
            numerator = f"CAST({count_expr} + {smoothing} AS decimal(19)) * {scale}"
            return f"1 + ({numerator}) div greatest({total_expr} + {smoothing} * n_terms, 1)"

        padded_counts_df = project(texts_df, ["lang", "source"], n="0L").unionByName(
            counts_df.select("lang", "source", "n")
        )
        lang_totals_df = aggregate(
            counts_df, ["lang"], lang_total="sum(n)", n_terms="count(DISTINCT term)"
        )
        totals_df = join_lookup(
            aggregate(padded_counts_df, ["lang", "source"], total="sum(n)"),
            lang_totals_df,
            ["lang"],
        ).fillna(0)
        sorted_df = materialize_parquet(
            derive(totals_df, floor=share_sql("0", "total"))
        ).orderBy("lang", "source")
        groups_df = materialize_parquet(
            derive(sorted_df, group="monotonically_increasing_id()")
        )
        shares_df = project(
            join_lookup(counts_df, groups_df, ["lang", "source"]),
            ["lang", "source", "term", "group", "floor"],
            share=share_sql("n", "total"),
            lang_share=share_sql("n_in_lang", "lang_total"),
        )
        return cls(groups_df, shares_df)

    def distances(self) -> DataFrame:
        """Return (lang, source, other, distance, rank) for each ordered pair of distinct sources in a language.

        Pairs are ranked per source by descending distance, with ties broken by the byte order of ``other``. If there
        are no frequent terms, every distance is 0.
        """
        amounts_df = self._distances_to_floors().unionByName(self._corrections())
        pairs_df = aggregate(amounts_df, ["low", "high"], distance="sum(amount)")
        symmetric_df = pairs_df.selectExpr(
            "distance", "stack(2, low, high, high, low) AS (group, partner)"
        )
        partners_df = self.groups.selectExpr("group AS partner", "source AS other")
        joined_df = symmetric_df.join(partners_df, "partner").join(self.groups, "group")
        return _add_rank(
            joined_df.select("lang", "source", "other", "distance"), "distance", "other"
        )

    def typical_terms(self, count: int = 50) -> DataFrame:
        """Return (lang, source, term, excess, rank) for each group's ``count`` most overrepresented terms.

        ``excess`` is the term's share in the group minus its share in the language. Only terms that occur in the group
        are considered, and ties are broken by the byte order of the term.
        """
        excess_df = project(
            self.shares, ["lang", "source", "term"], excess="share - lang_share"
        ).where("excess > 0")
        return _add_rank(excess_df, "excess", "term").where(col("rank") <= count)

    def _distances_to_floors(self) -> DataFrame:
        """Compute the distance from each group to the floor of every other group in its language.

        The collected arrays are bounded: a histogram has fewer than sqrt(2 N) bins, and ``roster`` has one entry for
        each of the group's output rows.
        """
        bins_df = aggregate(self.shares, ["group", "share"], n="count(*)")
        histograms_df = aggregate(
            bins_df, ["group"], bars="collect_list(struct(share, n))"
        )
        lang_groups_df = aggregate(
            self.groups, ["lang"], roster="collect_list(struct(group, floor))"
        )
        groups_df = join_lookup(
            self.groups.join(histograms_df, "group", "left").repartition("group"),
            lang_groups_df,
            ["lang"],
        )
        return groups_df.select(
            "group", "floor", "n_terms", "bars", "roster"
        ).mapInArrow(_compute_floor_distances, _PAIR_AMOUNT_SCHEMA)

    def _corrections(self) -> DataFrame:
        paths_df = aggregate(
            self.shares,
            ["lang", "term"],
            path="sort_array(collect_list(struct(group, share, floor)))",
        )
        distinct_paths_df = aggregate(paths_df, ["path"], multiplicity="count(*)")
        return (
            distinct_paths_df.repartitionByRange("path")
            .sortWithinPartitions("path")
            .mapInArrow(_compute_shared_term_corrections, _PAIR_AMOUNT_SCHEMA)
        )


def _add_rank(df: DataFrame, value_column: str, tiebreak_column: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(
        desc(value_column), tiebreak_column
    )
    return df.withColumn("rank", row_number().over(window))


def _struct_fields_to_numpy(structs: pa.ListArray, *names: str) -> list[np.ndarray]:
    return [structs.flatten().field(name).to_numpy() for name in names]


def _compute_floor_distances(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the distance from each group to the floor of every other group.

    In each pair, the group with the lower id subtracts the part that would otherwise be counted twice.
    """
    for batch in batches:
        for row_idx, (group, floor, n_terms) in enumerate(
            zip(*(column.to_numpy() for column in batch.columns[:3]))
        ):
            shares, counts = _struct_fields_to_numpy(
                batch["bars"].slice(row_idx, 1), "share", "n"
            )
            shares = np.append(shares, floor)
            counts = np.append(counts, n_terms - counts.sum())
            order = shares.argsort()
            cum_counts = counts_to_offsets(counts[order])
            cum_mass = counts_to_offsets((shares * counts)[order])

            partners, partner_floors = _struct_fields_to_numpy(
                batch["roster"].slice(row_idx, 1), "group", "floor"
            )
            partners, partner_floors = (
                partners[partners != group],
                partner_floors[partners != group],
            )
            split_idx = np.searchsorted(shares[order], partner_floors)
            amount = (
                cum_mass[-1]
                - 2 * cum_mass[split_idx]
                + partner_floors * (2 * cum_counts[split_idx] - n_terms)
            )
            amount -= (group < partners) * n_terms * np.abs(floor - partner_floors)
            low = np.minimum(group, partners)
            high = np.maximum(group, partners)
            yield pa.record_batch({"low": low, "high": high, "amount": amount})


def _compute_shared_term_corrections(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield corrections for terms that two groups share: the actual difference minus the floor-based estimate."""
    for batch in batches:
        group, share, floor = _struct_fields_to_numpy(
            batch["path"], "group", "share", "floor"
        )
        unique_groups, group = np.unique(group, return_inverse=True)
        unique_shares, share_idx = np.unique(share, return_inverse=True)
        _, first_idx, items = np.unique(
            group * len(unique_shares) + share_idx,
            return_index=True,
            return_inverse=True,
        )
        tree = PrefixTree.of(
            items,
            batch["path"].value_lengths().to_numpy(),
            batch["multiplicity"].to_numpy(),
        )
        group, share, floor = (
            values[first_idx[tree.item]] for values in (group, share, floor)
        )
        for node, ancestor in tree.lineages():
            estimate = abs(share[node] - floor[ancestor]) + abs(
                floor[node] - share[ancestor]
            )
            estimate -= abs(floor[node] - floor[ancestor])
            corrections = (abs(share[node] - share[ancestor]) - estimate) * tree.weight[
                node
            ]
            pairs, pair_idx = np.unique(
                group[ancestor] * len(unique_groups) + group[node], return_inverse=True
            )
            low, high = np.divmod(pairs, len(unique_groups))
            amount = sum_by_group(pair_idx, corrections, len(pairs))
            yield pa.record_batch(
                {
                    "low": unique_groups[low],
                    "high": unique_groups[high],
                    "amount": amount,
                }
            )
