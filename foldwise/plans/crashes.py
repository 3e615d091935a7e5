"""Jobs for a city's traffic crash feed: extracts, weekly rates, profiles and features. The feed contains duplicates."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.features.categorical import (
    FillMissingLevel,
    MarkUnseenLevels,
    PoolRareLevels,
)
from foldwise.features.numeric import ExtractDateParts
from foldwise.features.preprocessor import Preprocessor
from foldwise.functions.dates import calendar_part, midnight, week_start, years_before
from foldwise.functions.logic import if_else
from foldwise.functions.sql import aggregate, derive, project
from foldwise.operators.binning import summarise_hex_bins
from foldwise.operators.columns import TEXT
from foldwise.operators.groups import drop_boundary_periods, with_share, with_total
from foldwise.operators.levels import (
    count_levels,
    build_level_dictionary,
    encode_levels,
)
from foldwise.operators.ordering import (
    filter_by_position,
    top_with_ties,
    with_row_number,
)
from foldwise.operators.profile import (
    approximate_profile,
    column_profile,
    table_overview,
)
from foldwise.plans.catalog import job
from foldwise.runtime import materialize, materialize_parquet
from foldwise.sources.archive import MonthlyArchive
from foldwise.sources.outputs import OutputStore
from foldwise.sources.tables import read_table, stream_table, filter_trailing_years
from foldwise.streaming.counts import (
    aggregate_deduplicated_stream,
    create_upsert_writer,
)
from foldwise.streaming.running import run_available_now

RUN_DATE = date(2024, 7, 1)
DELIVERY_CUTOFF = datetime(2024, 6, 1)
WINDOW_YEARS = 2
MIN_CRASHES_PER_LEVEL = 10_000

# Columns that describe the crash scene, mapped to their data types.
SCENE_COLUMN_TYPES = {
    "crash_hour": "int",
    "report_type": "string",
    "num_units": "int",
    "posted_speed_limit": "int",
    "weather_condition": "string",
    "lighting_condition": "string",
    "roadway_surface_cond": "string",
    "first_crash_type": "string",
    "trafficway_type": "string",
    "prim_contributory_cause": "string",
    "latitude": "double",
    "longitude": "double",
}
HIGH_CARDINALITY_COLUMNS = (
    "weather_condition",
    "first_crash_type",
    "trafficway_type",
    "prim_contributory_cause",
)
OUTCOME_SCHEMA = "crash_id bigint, crash_date timestamp_ntz, injuries_total int"


def read_distinct_crashes(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated crashes, selecting only ``crash_id`` and ``columns`` so no others are scanned or shuffled."""
    return (
        read_table(spark, data_dir, "crashes").select("crash_id", *columns).distinct()
    )


def read_recent_crashes(
    spark: SparkSession, data_dir: str, run_date: date, *columns: str
) -> DataFrame:
    """Read ``columns`` for complete, deduplicated crashes in the trailing window, labelled 'injuries' or 'none'."""
    required_schema = ", ".join(
        [
            OUTCOME_SCHEMA,
            *(f"{name} {data_type}" for name, data_type in SCENE_COLUMN_TYPES.items()),
        ]
    )
    recent = filter_trailing_years(
        read_table(spark, data_dir, "crashes", required_schema),
        "crash_date",
        run_date,
        WINDOW_YEARS,
    )
    label = if_else(col("injuries_total") > 0, "injuries", "none").alias("injuries")
    return (
        recent.dropna(subset=["injuries_total", *SCENE_COLUMN_TYPES])
        .select("crash_id", label, *columns)
        .distinct()
    )


@job
def crash_window_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the trailing two years of the feed as a clean, labelled table. A rerun overwrites it with a new version."""
    crashes = read_recent_crashes(
        spark, data_dir, run_date, "crash_date", *SCENE_COLUMN_TYPES
    )
    outputs = OutputStore(spark, output_dir, "crash_window_extract")
    outputs.report(
        window=derive(
            crashes, report_type="if(report_type = '', 'UNKNOWN', report_type)"
        )
    )
    return outputs.read("window")


@job
def crash_archive_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Archive the feed by month, merge in the latest batch, and summarise the trailing two years by month.

    The latest batch contains the rows reported at or after ``cutoff``. Only the monthly partitions it affects are
    rewritten, and the summary skips partitions before its window.
    """
    feed = read_table(
        spark, data_dir, "crashes", f"{OUTCOME_SCHEMA}, notified_at timestamp_ntz"
    )
    archive_path = OutputStore(spark, output_dir, "crash_archive_refresh").location(
        "archive"
    )
    archive = MonthlyArchive(
        spark, archive_path, feed.schema, "crash_date", ["crash_id"]
    )
    is_latest_batch = (
        f"coalesce(notified_at >= timestamp_ntz'{cutoff.isoformat()}', false)"
    )
    archive.add(feed.where(f"NOT {is_latest_batch}"))
    archive.add(feed.where(is_latest_batch))
    return aggregate(
        derive(
            archive.after(years_before(run_date, WINDOW_YEARS)),
            month_start="trunc(date(crash_date), 'month')",
        ),
        ["month_start"],
        n_crashes="count(*)",
        n_added=f"count_if({is_latest_batch})",
        n_injuries="count_if(injuries_total > 0)",
        first_crash="min(crash_date)",
        last_crash="max(crash_date)",
    )


@job
def crash_recency_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spot_check: int = 222,
    positions: tuple[int] | tuple[int, int] | None = None,
) -> DataFrame:
    """Number crashes from newest to oldest and write the newest 25% as the test set and the rest as the training set.

    Test row number ``spot_check`` is written as a separate table, as is the row number or range in ``positions``.
    """
    crashes = read_table(spark, data_dir, "crashes").distinct()
    numbered = materialize_parquet(
        with_row_number(crashes, ["crash_date", "crash_id"], descending=["crash_date"])
    )
    n_rows = numbered.count()
    n_test = n_rows - 3 * n_rows // 4
    test = filter_by_position(numbered, 1, n_test)
    tables = {
        "test": test,
        "train": filter_by_position(numbered, n_test + 1, n_rows),
        "spot_check": filter_by_position(test, spot_check),
    }
    if positions:
        tables["requested"] = filter_by_position(numbered, *positions)
    OutputStore(spark, output_dir, "crash_recency_split").report(**tables)
    is_test = f"position <= {n_test}"
    return project(
        numbered,
        ["crash_id", "crash_date"],
        row_position="position",
        split=f"if({is_test}, 'test', 'train')",
        split_position=f"position - if({is_test}, 0, {n_test})",
        spot_check=f"{is_test} AND position = {spot_check}",
    )


@job
def crash_level_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dictionary-encode the text columns in first-seen order, so existing codes stay stable as new crashes arrive."""
    feed = read_table(spark, data_dir, "crashes")
    text_columns = TEXT.of(feed)
    outputs = OutputStore(spark, output_dir, "crash_level_codes")
    outputs.report(
        dictionary=build_level_dictionary(
            feed, text_columns, ["notified_at", "crash_id"]
        )
    )
    return encode_levels(
        read_distinct_crashes(spark, data_dir, *text_columns),
        outputs.read("dictionary"),
        text_columns,
    )


@job
def crash_weekly_injury_rate(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute weekly counts and injury rates for recent crashes, excluding the partial first and last weeks."""
    crashes = read_recent_crashes(spark, data_dir, run_date, "crash_date").withColumn(
        "week_start", week_start("crash_date")
    )
    weekly_counts = aggregate(
        crashes,
        ["week_start"],
        n_injuries="count_if(injuries = 'injuries')",
        n_none="count_if(injuries = 'none')",
        injury_rate="count_if(injuries = 'injuries') / count(*)",
    )
    return drop_boundary_periods(materialize(weekly_counts), "week_start")


@job
def crash_injury_mix(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the weekday and crash type distributions of recent crashes with and without injuries."""
    crashes = read_recent_crashes(
        spark, data_dir, run_date, "crash_date", "first_crash_type"
    )
    with_weekday = derive(crashes, weekday=calendar_part("crash_date", "weekday"))
    shares = with_share(
        count_levels(with_weekday, ["weekday", "first_crash_type"], ["injuries"]),
        ["feature", "injuries"],
    )
    return derive(
        with_total(shares, ["feature", "level"], "level_total"),
        common=f"level_total > {MIN_CRASHES_PER_LEVEL}",
    )


@job
def crash_weekly_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the feed and upsert weekly crash and injury counts into a table. A rerun resumes from the checkpoint."""
    outputs = OutputStore(spark, output_dir, "crash_weekly_stream")
    feed = stream_table(spark, data_dir, "crashes", OUTCOME_SCHEMA, files_per_batch)
    weekly_counts = aggregate_deduplicated_stream(
        feed.withColumn("week_start", week_start("crash_date")),
        "crash_id",
        ["week_start"],
        n_crashes="count(*)",
        n_injuries="count_if(injuries_total > 0)",
        n_unknown="count_if(injuries_total IS NULL)",
        injury_rate="try_divide(count_if(injuries_total > 0), count(injuries_total))",
    )
    run_available_now(
        spark,
        create_upsert_writer(
            weekly_counts,
            outputs.location("weeks"),
            ["week_start"],
            outputs.location("progress"),
        ),
    )
    return outputs.read("weeks")


@job
def crash_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the raw feed's size, column types and missing values."""
    return table_overview(read_table(spark, data_dir, "crashes"))


@job
def crash_top_levels(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the most frequent levels of each text column, with their share of all crashes."""
    text_columns = TEXT.of(read_table(spark, data_dir, "crashes"))
    shares = with_share(
        count_levels(
            read_distinct_crashes(spark, data_dir, *text_columns), text_columns
        ),
        ["feature"],
    )
    return top_with_ties(shares, "n", count, ["feature"])


@job
def crash_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column exactly: missing and distinct counts, moments, quartiles and string lengths."""
    return column_profile(read_table(spark, data_dir, "crashes"))


@job
def crash_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed by year in a single scan using sketches. Use when the exact profile is too expensive."""
    feed = read_table(spark, data_dir, "crashes")
    return approximate_profile(
        derive(feed, crash_year=calendar_part("crash_date", "year")),
        feed.columns,
        ["crash_year"],
    )


@job
def crash_hex_injury_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the injury rate per cell of a hexagonal grid that is twelve cells wide."""
    crashes = read_distinct_crashes(
        spark, data_dir, "injuries_total", "longitude", "latitude"
    )
    geocoded = crashes.where("injuries_total IS NOT NULL AND latitude > 0")
    return summarise_hex_bins(
        geocoded,
        "longitude",
        "latitude",
        12,
        injury_rate="count_if(injuries_total > 0) / count(*)",
    )


@job
def crash_pooled_features(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Build calendar and categorical features for each crash, handling rare, unseen and missing levels."""
    columns = ["crash_date", "street_name", *HIGH_CARDINALITY_COLUMNS]
    crashes = materialize(read_distinct_crashes(spark, data_dir, *columns))
    date_parts = ("weekday", "month", "year", "week")
    steps = [
        PoolRareLevels(HIGH_CARDINALITY_COLUMNS, 0.05, "OTHER"),
        MarkUnseenLevels(["street_name"]),
        FillMissingLevel(),
        ExtractDateParts(parts=date_parts),
    ]
    train = crashes.where(col("crash_date") < midnight(learn_before))
    features = Preprocessor.fit(train, "crash_id", columns, steps).transform(crashes)
    return features.selectExpr(
        "crash_id",
        *(f"crash_date_{part} AS crash_{part}" for part in date_parts),
        *columns[1:],
    )
