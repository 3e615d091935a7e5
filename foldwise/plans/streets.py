"""Jobs for street-level crash analysis: report distributions, clustering and injury risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foldwise.features.numeric import Standardise
from foldwise.features.preprocessor import Preprocessor
from foldwise.functions.dates import years_since
from foldwise.functions.sql import aggregate, project, text
from foldwise.models.design import Design
from foldwise.models.kmeans import KMeans
from foldwise.models.training import fit
from foldwise.models.wide_logistic import WideLogistic
from foldwise.operators.groups import with_share, with_total
from foldwise.operators.regression import logistic_trends, with_holm_adjustment
from foldwise.plans.catalog import job
from foldwise.plans.crashes import read_distinct_crashes
from foldwise.runtime import materialize
from foldwise.selection.explain import summarise_clusters
from foldwise.selection.workflow import Workflow
from foldwise.sources.outputs import OutputStore
from foldwise.sources.tables import create_local_table
from foldwise.stack import ResampleStack

CRASH_TYPE_FEATURES = {
    "z_rear": "REAR IMPACT",
    "z_parked": "PARKED VEHICLE",
    "z_foot": "PERSON ON FOOT",
}
FEATURES = [*CRASH_TYPE_FEATURES, "z_total"]
TREND_ORIGIN = date(2023, 1, 1)


def build_street_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised shares of three crash types and log crash count for streets with more than ten crashes."""
    crashes = read_distinct_crashes(
        spark, data_dir, "street_name", "first_crash_type"
    ).where("street_name IS NOT NULL")
    share_exprs = {
        name: f"count_if(first_crash_type = {text(crash_type)}) / count(*)"
        for name, crash_type in CRASH_TYPE_FEATURES.items()
    }
    streets = aggregate(
        crashes,
        ["street_name"],
        n_crashes="count(*)",
        **share_exprs,
        z_total="ln(count(*))",
    )
    streets = materialize(streets.where("n_crashes > 10"))
    return Preprocessor.fit(
        streets, "street_name", FEATURES, [Standardise()]
    ).transform(streets)


@job
def street_report_mix(
    spark: SparkSession, data_dir: str, busy_above: int = 50
) -> DataFrame:
    """Compute the distribution of at-scene and other reports across streets with more than ``busy_above`` crashes."""
    crashes = read_distinct_crashes(
        spark, data_dir, "street_name", "report_type"
    ).dropna()
    reports = project(crashes, ["street_name"], at_scene="report_type = 'AT SCENE'")
    counts = with_total(
        materialize(aggregate(reports, reports.columns, n="count(*)")),
        ["street_name"],
        "street_total",
    )
    return with_share(counts.where(f"street_total > {busy_above}"), ["at_scene"])


@job
def street_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group streets into five k-means clusters by crash type shares and crash volume."""
    streets = build_street_profiles(spark, data_dir)
    fitted = Workflow("street_name", None, FEATURES, KMeans(5)).fit(streets)
    OutputStore(spark, output_dir, "street_profile_clusters").report(
        clusters=summarise_clusters(fitted)
    )
    return project(fitted.transform(streets), streets.columns, cluster="int(pred)")


@job
def street_cluster_elbow(
    spark: SparkSession, data_dir: str, most_clusters: int = 9
) -> DataFrame:
    """Compute within- and between-cluster sums of squares for each k, for choosing k by the elbow method."""
    stack = ResampleStack.for_fitting(
        build_street_profiles(spark, data_dir), "street_name"
    ).with_roles(None, FEATURES)
    model = fit(Design.learn(stack), [KMeans(k) for k in range(1, most_clusters + 1)])
    within_ss = [clusters.within_ss.sum() for clusters in model.whole_fit] or [
        0.0
    ] * most_clusters
    rows = [
        (k, model.encoding.n_fitted, within_ss[0], ss, within_ss[0] - ss)
        for k, ss in enumerate(within_ss, start=1)
    ]
    return create_local_table(
        spark,
        rows,
        "k int, n_streets bigint, total_ss double, within_ss double, between_ss double",
    )


@job
def street_injury_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic trend of injury risk over time for each street, with Holm-adjusted p-values."""
    crashes = read_distinct_crashes(
        spark, data_dir, "street_name", "injuries_total", "crash_date"
    ).dropna()
    with_years = crashes.withColumn("years", years_since("crash_date", TREND_ORIGIN))
    trends = logistic_trends(
        with_years, "years", "int(injuries_total > 0)", "1", ["street_name"]
    )
    slope_tests = trends.selectExpr(
        "street_name",
        "trials AS n",
        "successes AS n_injured",
        "slope",
        "std_error",
        "p_value",
    )
    return with_holm_adjustment(slope_tests)


@job
def street_adjusted_injury_risk(
    spark: SparkSession, data_dir: str, ridge: float = 5.0
) -> DataFrame:
    """Estimate per-street injury odds ratios, adjusted for speed limit and crash attributes, in one logistic model.

    The ``ridge`` penalty shrinks streets with few crashes towards the average, so rare levels need no pooling.
    """
    numeric_columns = ["posted_speed_limit", "num_units"]
    text_columns = [
        "street_name",
        "first_crash_type",
        "lighting_condition",
        "prim_contributory_cause",
    ]
    crashes = read_distinct_crashes(
        spark, data_dir, "injuries_total", *numeric_columns, *text_columns
    ).dropna()
    fitted = WideLogistic(numeric_columns, text_columns, ridge).fit(
        crashes, "injuries_total > 0"
    )
    return project(
        fitted.coefficient_table(), ["term", "n"], odds_ratio="exp(coefficient)"
    )
