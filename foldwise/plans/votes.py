"""Jobs for countries' roll-call votes: tallies per issue, and PCA and UMAP embeddings of voting patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from foldwise.functions.logic import ordinal_encode
from foldwise.functions.numbers import TIE_DECIMALS
from foldwise.functions.sql import aggregate, project
from foldwise.operators import umap
from foldwise.operators.ordering import top_with_ties
from foldwise.operators.points import GROUP, POINT
from foldwise.operators.wide_components import MAX_MATRIX_ROWS, WideComponents
from foldwise.plans.catalog import job
from foldwise.sources.tables import read_table

# Vote levels in ascending order of agreement. Unrecognised and missing votes are encoded as abstentions.
VOTE_LEVELS = ("no", "abstain", "yes")
ABSTAIN_CODE = VOTE_LEVELS.index("abstain") + 1


def _read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "roll_call_issues")
        .select("rcid", "issue")
        .dropna()
        .distinct()
    )


def fit_voting_pca(
    spark: SparkSession, data_dir: str, components: int
) -> WideComponents:
    """Fit PCA on the vote matrix, which has one row per country and one column per roll call."""
    agreement = coalesce(ordinal_encode("vote", VOTE_LEVELS), lit(ABSTAIN_CODE))
    votes = read_table(spark, data_dir, "roll_call_votes").withColumn(
        "agreement", agreement
    )
    return WideComponents.fit(
        votes, "country", "rcid", "agreement", ABSTAIN_CODE, components
    )


@job
def vote_tally_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yes, abstain, no and other votes per country and issue."""
    votes = read_table(spark, data_dir, "roll_call_votes").distinct()
    votes_with_issue = votes.join(_read_issues(spark, data_dir), "rcid", "left").fillna(
        "(none)", "issue"
    )
    count_exprs = {
        f"n_{vote}": f"count_if(vote = '{vote}')" for vote in reversed(VOTE_LEVELS)
    }
    return aggregate(
        votes_with_issue,
        ["country", "issue"],
        **count_exprs,
        n_other=" - ".join(["count(*)", *count_exprs.values()]),
    )


@job
def vote_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's scores on the first five principal components of the vote matrix."""
    scores = fit_voting_pca(spark, data_dir, components=5).scores()
    return project(
        scores, ["country"], **{f"pc{i + 1}": f"get(scores, {i})" for i in range(5)}
    )


@job
def vote_pca_issue_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues of the roll calls with the largest absolute loadings on each of the first four components."""
    loadings = (
        fit_voting_pca(spark, data_dir, components=4)
        .loadings()
        .join(_read_issues(spark, data_dir), "rcid")
    )
    abs_loadings = project(
        loadings, ["component", "rcid", "issue"], abs_loading="abs(loading)"
    )
    return top_with_ties(
        abs_loadings, f"round(abs_loading, {TIE_DECIMALS})", 8, ["component"]
    )


@job
def vote_umap_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed countries in two dimensions with UMAP, so that countries with similar voting patterns are close."""
    # Using all components preserves the wide matrix's pairwise distances in fewer dimensions than there are countries.
    scores = fit_voting_pca(spark, data_dir, components=MAX_MATRIX_ROWS).scores()
    countries = project(
        scores,
        ["country"],
        **{GROUP: "0", POINT: umap.snapped("concat(scores, array(0D))")},
    )
    embedded = countries.join(
        umap.embed(countries, dimensions=2, neighbours=15, epochs=500), [GROUP, POINT]
    )
    return project(embedded, ["country"], umap_1="position[0]", umap_2="position[1]")
