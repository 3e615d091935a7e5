"""Giant pumpkin weigh-off jobs: clean the scraped results and model weight as a function of size."""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from foldwise.features.categorical import FillMissingLevel, PoolRareLevels
from foldwise.features.splines import BSpline, NaturalSpline
from foldwise.functions.numbers import parse_number
from foldwise.functions.sql import aggregate, derive, project
from foldwise.functions.strings import label, piece, snake_case
from foldwise.models.base import Learner
from foldwise.models.hinges import HingeRegression
from foldwise.models.linear import LinearRegression
from foldwise.models.trees.forest import BaggedTrees, RandomForest
from foldwise.operators.binning import compute_extents, count_fixed_width_bins
from foldwise.operators.groups import filter_by_group
from foldwise.operators.levels import lump_by_rank, rank_levels
from foldwise.operators.ordering import sort_rows
from foldwise.operators.quantiles import Distribution
from foldwise.operators.reshape import union_tables, build_scenario_grid, with_row_key
from foldwise.operators.sampling import with_quartile, with_split_and_folds
from foldwise.operators.smoothing import fit_polynomial_trends
from foldwise.plans.catalog import job
from foldwise.runtime import (
    run_concurrently,
    materialize,
    materialize_with_min_partitions,
)
from foldwise.selection.explain import coefficient_tests, with_confidence_bounds
from foldwise.selection.grids import build_regular_grid
from foldwise.selection.holdout import IS_TRAIN, Holdout
from foldwise.selection.resampling import Resampling
from foldwise.selection.trials import summarise_models, with_out_of_fold_predictions
from foldwise.selection.workflow import Workflow
from foldwise.sources.delimited import (
    replace_line_breaks,
    read_csv,
    parse_numeric_columns,
)
from foldwise.sources.outputs import OutputStore
from foldwise.sources.tables import create_local_table, read_table

PREDICTORS = ["contest_year", "ott", "country", "gpc_site"]


@job
def weigh_off_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scraped contest results into typed columns, one row per giant pumpkin entry."""
    pumpkins_df = read_table(spark, data_dir, "weigh_offs").where(piece("id", 1) == "P")
    numeric_cols = (
        parse_number(name).alias(name) for name in ("weight_lbs", "ott", "place")
    )
    return pumpkins_df.select(
        parse_number(piece("id", 0)).try_cast("int").alias("contest_year"),
        *numeric_cols,
        "country",
        "gpc_site",
    )


@job
def weigh_off_csv_bulk_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a dirty CSV export into a typed table in parallel splits, quarantining values that fail numeric parsing."""
    outputs = OutputStore(spark, output_dir, "weigh_off_csv_bulk_load")
    raw_df = read_table(spark, data_dir, "weigh_offs")
    csv_df = read_csv(
        spark,
        outputs.export_csv("export", replace_line_breaks(raw_df)),
        raw_df.schema,
        multiline=False,
    )
    parsed_df = parse_numeric_columns(csv_df, ["place", "weight_lbs", "ott"])
    problem_columns_expr = (
        "if(size(problems) > 0, array_join(problems.column_name, ','), '(none)')"
    )
    outputs.report(
        typed=project(parsed_df, raw_df.columns, problem_columns=problem_columns_expr),
        quarantine=parsed_df.selectExpr("inline(problems)"),
    )
    return outputs.read("typed")


def read_valid_pumpkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pumpkins with a non-null year and weight and a plausible over-the-top (OTT) size."""
    is_valid = "contest_year IS NOT NULL AND weight_lbs IS NOT NULL AND ott > 20 AND ott < 1000"
    return (
        weigh_off_clean(spark, data_dir)
        .where(is_valid)
        .select(*PREDICTORS, "weight_lbs")
    )


def _build_weight_workflow(
    outcome: str, learner: Learner, rare_below: float
) -> Workflow:
    steps = [
        FillMissingLevel(label="Other"),
        PoolRareLevels(threshold=rare_below, label="Other"),
    ]
    return Workflow("row_key", outcome, PREDICTORS, learner, steps)


@job
def weigh_off_country_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight box plot statistics for the ten most frequent countries and the rest, ranked by median."""
    weights_df = (
        weigh_off_clean(spark, data_dir)
        .selectExpr("country", "weight_lbs AS value")
        .dropna()
    )
    counts_df = materialize(aggregate(weights_df, ["country", "value"], n="count(*)"))
    lumped_df = aggregate(
        lump_by_rank(counts_df, "country", 10, weight="n"),
        ["country", "value"],
        n="sum(n)",
    )
    stats_df = (
        Distribution(lumped_df, ["country"])
        .box_plots()
        .drop("minimum", "mean", "maximum")
    )
    return rank_levels(stats_df, "country", "median", name="median_rank")


@job
def weigh_off_site_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heaviest pumpkins per site and year, including ties, with a snake_case contest identifier."""
    pumpkins_df = weigh_off_clean(spark, data_dir).dropna(
        subset=["gpc_site", "contest_year", "weight_lbs"]
    )
    heaviest_df = filter_by_group(
        pumpkins_df,
        ["gpc_site", "contest_year"],
        "weight_lbs = heaviest",
        heaviest="max(weight_lbs)",
    )
    return heaviest_df.select(
        snake_case(label("gpc_site", "contest_year")).alias("contest"), "*"
    ).drop("place")


@job
def weigh_off_size_weight_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pumpkins in bins of 10 inches of over-the-top size by 50 pounds of weight."""
    return count_fixed_width_bins(
        read_valid_pumpkins(spark, data_dir), {"ott": 10, "weight_lbs": 50}
    )


@job
def weigh_off_natural_splines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit natural splines of weight against size with increasing degrees of freedom and 95% confidence bands."""
    pumpkins_df = materialize(
        with_row_key(read_valid_pumpkins(spark, data_dir).select("ott", "weight_lbs"))
    )
    grid_df = create_local_table(
        spark,
        enumerate(compute_extents(pumpkins_df, ["ott"])[0].grid(80)),
        "point int, ott double",
    )

    def fit_curve(deg_free: int) -> DataFrame:
        spline = Workflow(
            "row_key",
            "weight_lbs",
            ["ott"],
            LinearRegression(),
            [NaturalSpline(["ott"], deg_free)],
        )
        return with_confidence_bounds(
            spline.fit(pumpkins_df), grid_df.selectExpr(f"{deg_free} AS deg_free", "*")
        )

    return union_tables(run_concurrently(spark, fit_curve, [2, 4, 6, 8, 10, 15]))


@job
def weigh_off_spline_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cubic trend of weight against over-the-top size for each contest year."""
    trends_df = fit_polynomial_trends(
        read_valid_pumpkins(spark, data_dir),
        "ott",
        "weight_lbs",
        ["contest_year"],
        degree=3,
    )
    return project(
        trends_df, ["contest_year", "point", "n", "ott"], fitted_weight="fitted"
    )


@job
def weigh_off_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare random forest, MARS and spline regression models of weight on the same cross-validation folds."""
    keyed_df = with_quartile(
        materialize(with_row_key(read_valid_pumpkins(spark, data_dir))), "weight_lbs"
    )
    pumpkins_df = materialize_with_min_partitions(
        with_split_and_folds(keyed_df, "row_key", 10, ["stratum"])
    )
    train_df = pumpkins_df.where(IS_TRAIN)
    forest = _build_weight_workflow(
        "weight_lbs", RandomForest(trees=1000, min_n=5), rare_below=0.02
    )
    spline = forest.using(LinearRegression(), BSpline(["ott"]))
    workflows = {
        "forest": forest,
        "mars": forest.using(HingeRegression()),
        "spline": spline,
    }
    results = Resampling.given_folds(train_df, "row_key", 10, "fold").compare(workflows)
    OutputStore(spark, output_dir, "weigh_off_model_comparison").report(
        fold_metrics=summarise_models(results),
        spline_coefficients=lambda: sort_rows(
            coefficient_tests(spline.fit(train_df)), "abs(estimate) DESC"
        ),
    )
    return with_out_of_fold_predictions(pumpkins_df, results, "pred").drop(
        "row_key", "stratum", "split"
    )


@job
def weigh_off_spline_df_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune spline degrees of freedom on bootstraps, selecting by the percent-loss and one-standard-error rules."""
    holdout = Holdout.by_quartile(
        with_row_key(read_valid_pumpkins(spark, data_dir).select("ott", "weight_lbs")),
        "row_key",
        "ott",
    )
    spline = Workflow(
        "row_key",
        "weight_lbs",
        ["ott"],
        LinearRegression(),
        [NaturalSpline(["ott"], deg_free=3)],
    )
    results = holdout.bootstraps(25).tune(
        spline, build_regular_grid(deg_free=[1, 2, 3, 5, 7, 10])
    )
    OutputStore(spark, output_dir, "weigh_off_spline_df_tuning").report(
        test_metrics=spline.fit(holdout.train).assess(holdout.test).metrics
    )
    get_deg_free = itemgetter("deg_free")
    selected_ids = results.simplest_within_percent(
        "rmse", 5, get_deg_free
    ), results.simplest_within_one_std_err("rmse", get_deg_free)
    rsq = {summary.candidate: summary.mean for summary in results.ranking("rsq")}
    rows = [
        (
            get_deg_free(results.candidates[idx]),
            mean,
            std_err,
            rsq[idx],
            *(idx == best_id for best_id in selected_ids),
        )
        for idx, mean, _, std_err in sorted(results.ranking("rmse"))
    ]
    schema = "deg_free int, rmse double, std_err double, rsq double, by_pct_loss boolean, by_one_std_err boolean"
    return create_local_table(spark, rows, schema)


@job
def weigh_off_bagged_what_if(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit bagged tree and bagged MARS models of log weight and compare them on a grid of countries and sizes."""
    pumpkins_df = with_row_key(
        read_valid_pumpkins(spark, data_dir).where("weight_lbs > 0")
    )
    holdout = Holdout.by_quartile(
        derive(pumpkins_df, log_weight="ln(weight_lbs)"), "row_key", "weight_lbs"
    )
    learners = {
        "tree": BaggedTrees(trees=25, min_n=10, levels="indicators"),
        "mars": HingeRegression(bags=25),
    }
    workflows = [
        _build_weight_workflow("log_weight", learner, rare_below=0.005)
        for learner in learners.values()
    ]
    fits = dict(
        zip(
            learners,
            run_concurrently(
                spark, lambda workflow: workflow.fit(holdout.train), workflows
            ),
        )
    )
    test_metrics = {
        name: fitted.assess(holdout.test).metrics(["rmse", "rsq", "mae"])
        for name, fitted in fits.items()
    }
    OutputStore(spark, output_dir, "weigh_off_bagged_what_if").report(
        test_metrics=union_tables(test_metrics)
    )

    country_counts_df = aggregate(
        holdout.rows.where("country IS NOT NULL"), ["country"], n="count(*)"
    )
    top_countries = [
        row.country for row in sort_rows(country_counts_df, "n DESC", "country").take(3)
    ]
    schema = "country string, ott double, contest_year int, gpc_site string"
    grid_df = build_scenario_grid(
        spark, schema, [*top_countries, "Other"], range(200, 441, 40), [2021], ["Other"]
    )
    for name, fitted in fits.items():
        grid_df = fitted.transform(grid_df).withColumnRenamed("pred", f"pred_{name}")
    return grid_df.selectExpr("country", "int(ott) AS ott", "pred_tree", "pred_mars")
