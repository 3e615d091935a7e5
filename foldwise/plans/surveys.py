"""Jobs for airline passenger satisfaction surveys: cleaning, cross-tabulations, correlations and delay analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foldwise.features.categorical import Indicators, FillMissingLevel, PoolRareLevels
from foldwise.features.imputation import LinearImputer, MedianImputer
from foldwise.features.numeric import Standardise
from foldwise.features.preprocessor import Preprocessor
from foldwise.functions.distributions import p_value
from foldwise.functions.logic import recode
from foldwise.functions.numbers import band, non_finite_to_null
from foldwise.functions.sql import derive, project, explode_structs, struct
from foldwise.functions.strings import MISSING_LABEL, format_percent, title_case
from foldwise.operators.aggregates import (
    ENTROPY,
    MEAN_DIFFERENCE,
    N_MISSING,
    Aggregate,
    aggregate_columns,
)
from foldwise.operators.binning import histograms
from foldwise.operators.columns import ALL, NUMERIC, TEXT, Columns
from foldwise.operators.correlation import (
    get_column_pairs,
    screen_correlated_columns,
    pearson,
)
from foldwise.operators.groups import with_group_stats, with_share
from foldwise.operators.joins import join
from foldwise.operators.levels import count_levels, compute_hierarchy_shares
from foldwise.operators.metrics import regression_metrics, two_class_metrics
from foldwise.operators.neighbour_index import NeighbourIndex, choose_slack
from foldwise.operators.points import GROUP, POINT, build_point_sql
from foldwise.operators.quantiles import Distribution
from foldwise.operators.regression import fit_lines
from foldwise.operators.reshape import to_long
from foldwise.operators.sampling import sample_exact
from foldwise.plans.catalog import job
from foldwise.runtime import materialize_parquet
from foldwise.sources.outputs import OutputStore
from foldwise.sources.tables import create_local_table, read_table

ARRIVAL_DELAY = "arrival_delay_in_minutes"
DEPARTURE_DELAY = "departure_delay_in_minutes"
ARRIVAL_PREDICTORS = (DEPARTURE_DELAY, "flight_distance", "age")
NUMERIC_RESPONSE_COLUMNS = NUMERIC.but("id", "sr")
COLUMN_AGGREGATES = {
    "n_missing": N_MISSING,
    "entropy": ENTROPY,
    "mean_difference": MEAN_DIFFERENCE,
}
SATISFACTION_LABELS = {"Satisfied": "Yes", "Neutral Or Dissatisfied": "No"}

# Inclusive upper edges and labels of the age bins. The last label covers ages above the last edge.
AGE_BIN_EDGES = (10, 18, 25, 35, 45, 50, 64)
AGE_LABELS = ("0-10", "11-18", "18-25", "26-35", "36-45", "46-50", "51-64", "> 64")


def read_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airline_surveys")


def read_clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the responses with text columns normalised to title case."""
    responses = read_raw_responses(spark, data_dir)
    return responses.withColumns(
        {name: title_case(name) for name in TEXT.of(responses)}
    )


def read_recoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned responses with satisfaction recoded to 'Yes', 'No' or null."""
    return read_clean_responses(spark, data_dir).withColumn(
        "satisfaction", recode("satisfaction", SATISFACTION_LABELS)
    )


def read_labelled_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_recoded_responses(spark, data_dir).where("satisfaction IS NOT NULL")


def _impute_mean_arrival_delay(responses: DataFrame) -> DataFrame:
    responses = with_group_stats(
        non_finite_to_null(responses, [ARRIVAL_DELAY]),
        [],
        _mean=f"avg({ARRIVAL_DELAY})",
    )
    return derive(responses, {ARRIVAL_DELAY: f"coalesce({ARRIVAL_DELAY}, _mean)"}).drop(
        "_mean"
    )


@job
def survey_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise text columns, recode satisfaction and impute missing arrival delays with the mean."""
    return _impute_mean_arrival_delay(read_recoded_responses(spark, data_dir))


@job
def survey_satisfaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate satisfaction against age groups, traveller attributes and ratings within each travel class."""
    attribute_columns = ["gender", "customer_type", "type_of_travel", "age_group"]
    rating_columns = [
        "gate_location",
        "online_boarding",
        "seat_comfort",
        "departure_arrival_time_convenient",
    ]
    responses = read_labelled_responses(spark, data_dir).withColumn(
        "age_group", band("age", AGE_BIN_EDGES, AGE_LABELS)
    )
    counts = count_levels(
        responses.fillna(MISSING_LABEL, "travel_class"),
        attribute_columns + rating_columns,
        ["travel_class", "satisfaction"],
    )
    return with_share(counts, ["feature", "level", "travel_class"])


@job
def survey_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment responses by class, then type of travel, then satisfaction, with each segment's share of its parent."""
    segments = compute_hierarchy_shares(
        read_labelled_responses(spark, data_dir),
        ["travel_class", "type_of_travel", "satisfaction"],
    )
    return segments.withColumn("caption", format_percent("share"))


@job
def survey_outcome_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric response column per satisfaction outcome."""
    responses = non_finite_to_null(read_labelled_responses(spark, data_dir))
    unpivoted = to_long(
        responses,
        NUMERIC_RESPONSE_COLUMNS.of(responses),
        ["satisfaction"],
        name="feature",
    )
    return Distribution.of(unpivoted, "value", ["feature", "satisfaction"]).box_plots()


@job
def survey_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric response columns, overall and per satisfaction outcome."""
    responses = read_recoded_responses(spark, data_dir)
    columns = NUMERIC_RESPONSE_COLUMNS.of(responses)
    segmented = derive(responses, segment="explode(array('all', satisfaction))").where(
        "segment IS NOT NULL"
    )
    grid_rows = [
        (segment, *pair)
        for segment in ("all", *SATISFACTION_LABELS.values())
        for pair in get_column_pairs(columns)
    ]
    grid = create_local_table(
        spark, grid_rows, "segment string, col_a string, col_b string"
    )
    return join(grid, pearson(segmented, columns, ["segment"])).fillna(0, "n")


@job
def survey_correlation_screen(
    spark: SparkSession, data_dir: str, limit: float = 0.7
) -> DataFrame:
    """Select numeric response columns to drop so that no remaining pair is highly correlated."""
    responses = read_raw_responses(spark, data_dir)
    return screen_correlated_columns(
        responses, NUMERIC_RESPONSE_COLUMNS.of(responses), limit
    )


@job
def survey_delay_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and on flight distance separately, with t-tests and goodness of fit."""
    responses = _impute_mean_arrival_delay(read_raw_responses(spark, data_dir))
    unpivoted = to_long(
        responses,
        [DEPARTURE_DELAY, "flight_distance"],
        [ARRIVAL_DELAY],
        name="predictor",
    )
    term_structs = (
        struct(term=f"'{term}'", estimate=term, std_error=f"{term}_error")
        for term in ("intercept", "slope")
    )
    coefficients = fit_lines(
        unpivoted, "value", ARRIVAL_DELAY, ["predictor"]
    ).selectExpr("*", explode_structs(term_structs))
    t_tests = derive(
        coefficients,
        statistic="try_divide(estimate, std_error)",
        r_squared="1 - try_divide(rss, tss)",
    )
    t_tests = t_tests.withColumn("p_value", p_value(spark, "statistic", "n - 2"))
    stat_columns = [
        "estimate",
        "std_error",
        "statistic",
        "p_value",
        "r_squared",
        "sigma",
    ]
    return project(
        t_tests,
        ["predictor", "term", "n"],
        **{name: f"if(n > 2 AND tss > 0, {name}, null)" for name in stat_columns},
    )


@job
def survey_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of age, distance and delays per satisfaction outcome."""
    bins = {"age": 30, "flight_distance": 40, DEPARTURE_DELAY: 30, ARRIVAL_DELAY: 30}
    return histograms(read_labelled_responses(spark, data_dir), bins, ["satisfaction"])


@job
def survey_exact_sample(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Sample exactly ``size`` responses. The sample is reproducible from the seed on any engine."""
    sampled = sample_exact(
        read_raw_responses(spark, data_dir).select(
            "id", "travel_class", "age", "satisfaction"
        ),
        "id",
        size,
    )
    return sampled.selectExpr(
        "id", "int(draw) AS draw", "travel_class", "age", "satisfaction"
    )


@job
def survey_linear_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing arrival delays with a linear model, after median-imputing its predictors."""
    columns = [*ARRIVAL_PREDICTORS, ARRIVAL_DELAY]
    responses = project(
        non_finite_to_null(read_raw_responses(spark, data_dir)),
        ["id", *columns],
        arrival_imputed=f"{ARRIVAL_DELAY} IS NULL",
    )
    steps = [
        MedianImputer(ARRIVAL_PREDICTORS),
        LinearImputer([ARRIVAL_DELAY], only_unique=True),
    ]
    return (
        Preprocessor.fit(responses, "id", columns, steps)
        .transform(responses)
        .select(responses.columns)
    )


@job
def survey_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate departure delay as a prediction of arrival delay, per travel class."""
    responses = read_clean_responses(spark, data_dir).fillna(
        MISSING_LABEL, "travel_class"
    )
    count_column_by_metric = {"rmse": "n", "mae": "n", "rsq": "n", "mape": "n_nonzero"}
    metrics_expr = explode_structs(
        struct(metric=f"'{name}'", n=count_column, estimate=name)
        for name, count_column in count_column_by_metric.items()
    )
    return regression_metrics(
        responses, ARRIVAL_DELAY, DEPARTURE_DELAY, ["travel_class"]
    ).selectExpr("travel_class", metrics_expr)


@job
def survey_confusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate an online boarding rating of 4 or higher as a prediction of satisfaction, per type of travel."""
    responses = read_labelled_responses(spark, data_dir).where(
        "online_boarding IS NOT NULL"
    )
    filled = responses.fillna(MISSING_LABEL, "type_of_travel")
    return two_class_metrics(
        filled, "satisfaction = 'Yes'", "online_boarding >= 4", ["type_of_travel"]
    )


def build_traveller_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveller's satisfaction and a feature vector of the other columns, scaled or one-hot encoded."""
    responses = read_recoded_responses(spark, data_dir).drop("sr")
    feature_columns = [
        name for name in responses.columns if name not in ("id", "satisfaction")
    ]
    steps = [
        MedianImputer(otherwise=0),
        Standardise(),
        PoolRareLevels(threshold=0.01),
        FillMissingLevel(),
        Indicators(one_hot=True),
    ]
    encoded = Preprocessor.fit(responses, "id", feature_columns, steps).transform(
        responses
    )
    vector_expr = build_point_sql(
        [name for name in encoded.columns if name not in ("id", "satisfaction")]
    )
    return project(encoded, ["id", "satisfaction"], **{GROUP: "0", POINT: vector_expr})


@job
def survey_lookalike_travellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: int = 100,
    recall: float = 0.95,
) -> DataFrame:
    """Return the ten nearest neighbours, and their satisfaction, of each traveller whose id is a multiple of ``every``.

    The search uses an approximate index over all travellers in about twenty dimensions. Measured recall is reported.
    """
    travellers = materialize_parquet(build_traveller_vectors(spark, data_dir))
    queries = travellers.where(f"id % {every} = 0")
    index = NeighbourIndex.of(travellers, "id", 10, exclude_self=True)
    recall_by_slack = index.recalls(queries)
    slack = choose_slack(recall_by_slack, recall)
    recall_rows = [
        (candidate_slack, measured_recall, candidate_slack == slack)
        for candidate_slack, measured_recall in recall_by_slack.items()
    ]
    outputs = OutputStore(spark, output_dir, "survey_lookalike_travellers")
    outputs.report(
        recall=create_local_table(
            spark, recall_rows, "slack double, recall double, used boolean"
        )
    )
    return project(
        index.nearest(queries, slack).selectExpr(
            "id", "posexplode(neighbours) AS (place, other)"
        ),
        ["id"],
        neighbour_rank="place + 1",
        neighbour_id="other.id",
        distance="other.distance",
        neighbour_satisfaction="other.satisfaction",
    )


@job
def survey_column_aggregates(
    spark: SparkSession,
    data_dir: str,
    columns: Columns = ALL.but("id", "sr"),
    aggregates: Mapping[str, Aggregate] = COLUMN_AGGREGATES,
) -> DataFrame:
    """Compute named aggregates for each response column: by default missing count, entropy and mean difference."""
    return aggregate_columns(read_raw_responses(spark, data_dir), aggregates, columns)
