"""Jobs for house sales: data checks, price summaries, features and projections. Unpriced houses are the scoring set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from foldwise.features.categorical import SparseIndicators
from foldwise.features.numeric import LogTransform, Standardise
from foldwise.features.preprocessor import Preprocessor, Step
from foldwise.features.projection import PartialLeastSquares, PrincipalComponents, Umap
from foldwise.functions.logic import is_in, merge_levels
from foldwise.functions.numbers import bin_upper_edge, is_finite, nan_to_null
from foldwise.functions.sql import (
    derive,
    number,
    project,
    quote,
    explode_structs,
    struct,
    text,
)
from foldwise.operators.columns import ALL, NUMERIC, TEXT
from foldwise.operators.density import kernel_density, compute_normal_qq
from foldwise.operators.levels import unpivot_features, compute_level_means
from foldwise.operators.neighbours import build_neighbour_graph
from foldwise.operators.profile import (
    compare_sides,
    missing_bands,
    numeric_diagnostics,
    variance_screen,
)
from foldwise.operators.quantiles import Distribution, find_outliers
from foldwise.operators.reshape import to_long
from foldwise.operators.sampling import with_quartile, with_split_and_folds
from foldwise.operators.smoothing import fit_loess_trend
from foldwise.plans.catalog import job
from foldwise.selection.holdout import IS_TEST, IS_TRAIN
from foldwise.sources.outputs import OutputStore
from foldwise.sources.tables import read_table

ATTRIBUTE_COLUMNS = ALL.but("id", "sale_price")
MEASUREMENT_COLUMNS = [
    "lot_area",
    "overall_qual",
    "overall_cond",
    "year_built",
    "year_remod_add",
    "total_bsmt_sf",
    "gr_liv_area",
    "fireplaces",
]
HAS_PRICE = f"coalesce({is_finite('sale_price')}, false)"

# Top-quality houses that sold for less than this log price are outliers.
CHEAP_LOG_PRICE_THRESHOLD = 12.2
# The level used to impute nulls in each categorical column.
CATEGORICAL_FILL_VALUES = {
    "mas_vnr_type": "BrkFace",
    "bsmt_qual": "NoBsmt",
    "kitchen_qual": "TA",
    "garage_finish": "NoGarage",
}
# Rare or similarly priced levels to merge, as {column: {merged level: original levels}}.
MERGED_LEVELS = {
    "neighborhood": {
        "BrelmSovik": ["Brelm", "Sovik"],
        "NurrowMaldry": ["Nurrow", "Maldry"],
    },
    "house_style": {"2Story": ["2.5Fin"], "1.5Fin": ["2.5Unf"]},
    "foundation": {"CBlockStone": ["CBlock", "Stone"], "PConcWood": ["PConc", "Wood"]},
    "heating_qc": {"FaPo": ["Fa", "Po"]},
    "overall_qual": {"123": [1, 2, 3]},
    "fireplaces": {"234": [2, 3, 4]},
}
FEATURES = [
    "total_area",
    "building_age",
    "age_over90",
    "cond_is123",
    "cond_is4",
    "remod_bin",
    "neighborhood",
    "exter_qual",
    "kitchen_qual",
    "foundation",
    "central_air",
    "bsmt_qual",
    "garage_finish",
    "overall_qual",
    "fireplaces",
    "house_style",
    "mas_vnr_type",
    "heating_qc",
]

# Approximate search prunes a cell unless it could contain a neighbour this much closer than the current k-th nearest.
NEIGHBOUR_SLACK = 0.5


def read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def with_log_price(houses: DataFrame) -> DataFrame:
    """Add ``log_price`` and ``split``: 'train' for houses with a finite positive price, else 'test'."""
    labelled = derive(houses, log_price=f"if({HAS_PRICE}, ln(sale_price), null)")
    return derive(labelled, split="if(log_price IS NULL, 'test', 'train')")


def read_priced_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_log_price(read_houses(spark, data_dir).where("sale_price > 0")).where(
        IS_TRAIN
    )


def read_complete_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the houses that have finite values in all ``MEASUREMENT_COLUMNS``."""
    houses = with_log_price(
        read_houses(spark, data_dir).where(is_finite(*MEASUREMENT_COLUMNS))
    )
    return houses.select("id", "split", "log_price", *MEASUREMENT_COLUMNS)


def with_features(houses: DataFrame) -> DataFrame:
    """Drop outliers and add or recode the ``FEATURES`` columns. Numeric fills and bins are fitted on priced houses."""
    inliers = with_log_price(nan_to_null(houses)).where(
        f"(overall_qual = 10 AND log_price < {CHEAP_LOG_PRICE_THRESHOLD}) IS NOT TRUE"
    )
    distribution = Distribution.of(
        to_long(inliers.where(IS_TRAIN), ["total_bsmt_sf", "year_remod_add"]),
        "value",
        ["column_name"],
    )
    train_quantiles = dict(
        distribution.summary([0, 0.5]).select("column_name", "quantiles").collect()
    )
    _, median_basement_area = train_quantiles.get("total_bsmt_sf", (None, None))
    min_remodel_year, _ = train_quantiles.get("year_remod_add", (None, None))
    return inliers.fillna(CATEGORICAL_FILL_VALUES).withColumns(
        {
            "total_area": expr(
                f"gr_liv_area + coalesce(total_bsmt_sf, {number(median_basement_area)})"
            ),
            "building_age": expr("try_subtract(yr_sold, year_built)"),
            "age_over90": expr("try_subtract(yr_sold, year_built) > 90"),
            "cond_is123": is_in("overall_cond", [1, 2, 3]),
            "cond_is4": is_in("overall_cond", [4]),
            "remod_bin": bin_upper_edge("year_remod_add", 5, min_remodel_year).try_cast(
                "int"
            ),
            **{
                name: merge_levels(name, level_groups)
                for name, level_groups in MERGED_LEVELS.items()
            },
        }
    )


@job
def house_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price model features: drop outliers, impute nulls, merge levels, bin years, and derive area and age."""
    return with_features(read_houses(spark, data_dir)).select(
        "id", "split", "log_price", *FEATURES
    )


@job
def house_price_outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each feature level. Return one row per house and level, with context for review."""
    houses = read_priced_houses(spark, data_dir)
    features = [
        *TEXT.but("split").of(houses),
        "overall_qual",
        "overall_cond",
        "fireplaces",
    ]
    context_columns = ["lot_area", "neighborhood", "overall_qual", "gr_liv_area"]
    outliers = find_outliers(
        unpivot_features(houses, features, ["id", "log_price", *context_columns]),
        "log_price",
        ["feature", "level"],
    )
    flagged = derive(
        outliers, n_level="n", n_flags="int(count(*) OVER (PARTITION BY id))"
    )
    return flagged.select(
        "id",
        "feature",
        "level",
        "n_level",
        "log_price",
        "side",
        "fence",
        "n_flags",
        *context_columns,
    )


@job
def house_train_test_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare priced and unpriced houses per column for missing values and levels present in only one split."""
    houses = read_houses(spark, data_dir)
    return compare_sides(houses, HAS_PRICE, ATTRIBUTE_COLUMNS.of(houses))


@job
def house_numeric_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every numeric column for zeros, negative values and outliers."""
    houses = read_houses(spark, data_dir)
    return numeric_diagnostics(houses, NUMERIC.but("id").of(houses))


@job
def house_missing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band the priced houses' columns by missing rate, and count the complete rows gained by dropping the sparsest."""
    return missing_bands(read_houses(spark, data_dir).where(HAS_PRICE))


@job
def house_variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns that are constant or nearly constant among priced houses."""
    houses = read_houses(spark, data_dir).where(HAS_PRICE)
    return variance_screen(houses, ATTRIBUTE_COLUMNS.of(houses))


@job
def house_level_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels of every categorical column by mean log price, with confidence bounds."""
    houses = read_priced_houses(spark, data_dir)
    return compute_level_means(
        houses,
        [*TEXT.but("split").of(houses), "overall_qual", "overall_cond", "fireplaces"],
        "log_price",
    )


@job
def house_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of log price for each neighbourhood."""
    houses = read_priced_houses(spark, data_dir).where("neighborhood IS NOT NULL")
    return kernel_density(houses, ["log_price"], ["neighborhood"]).selectExpr(
        "neighborhood",
        "log_price_point AS point",
        "log_price",
        "n",
        "log_price_bandwidth AS bandwidth",
        "density",
    )


@job
def house_price_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for price and log price at each percentile."""
    return compute_normal_qq(
        derive(read_priced_houses(spark, data_dir), price="sale_price"),
        ["price", "log_price"],
    )


@job
def house_price_local_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of log price against log living area."""
    houses = derive(read_priced_houses(spark, data_dir), log_area="ln(gr_liv_area)")
    return fit_loess_trend(houses, "log_area", "log_price").withColumnRenamed(
        "fitted", "fitted_log_price"
    )


@job
def house_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign priced houses to a price-stratified split and ten folds, reproducible from the seed on any engine."""
    houses = with_quartile(read_houses(spark, data_dir).where(HAS_PRICE), "sale_price")
    return with_split_and_folds(houses.select("id", "stratum"), "id", 10, ["stratum"])


@job
def house_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save log, scaling and indicator steps on priced houses; return unpriced houses' features in long form."""
    houses = read_houses(spark, data_dir)
    feature_columns = ATTRIBUTE_COLUMNS.of(houses)
    steps = [LogTransform(offset=1), Standardise(if_constant=None), SparseIndicators()]
    preprocessor = Preprocessor.fit(
        houses.where(HAS_PRICE), "id", feature_columns, steps
    )
    OutputStore(spark, output_dir, "house_design_matrix").store_model(preprocessor)
    feature_structs = [
        struct(feature=text(name), value=quote(name))
        for name in NUMERIC.of(houses, feature_columns)
    ] + [
        struct(
            feature=f"coalesce({quote(name)}, {text(name)})",
            value=f"if({quote(name)} IS NULL, null, 1D)",
        )
        for name in TEXT.of(houses)
    ]
    unpriced = preprocessor.transform(houses.where(f"NOT {HAS_PRICE}"))
    return unpriced.selectExpr("id", explode_structs(feature_structs)).where(
        "feature != ''"
    )


def _project_test_houses(
    spark: SparkSession, data_dir: str, outputs: OutputStore, projection: Step
) -> DataFrame:
    houses = read_complete_houses(spark, data_dir)
    preprocessor = Preprocessor.fit(
        houses.where(IS_TRAIN),
        "id",
        MEASUREMENT_COLUMNS,
        [projection],
        outcome="log_price",
    )
    outputs.report(
        loadings=preprocessor.learned(type(projection)).largest_loadings(spark, 5)
    )
    return preprocessor.transform(houses.where(IS_TEST)).drop("split", "log_price")


@job
def house_pca_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project unpriced houses onto the first four principal components fitted on priced houses."""
    return _project_test_houses(
        spark,
        data_dir,
        OutputStore(spark, output_dir, "house_pca_scores"),
        PrincipalComponents(components=4),
    )


@job
def house_pls_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project unpriced houses onto the first four partial least squares components fitted against log price."""
    return _project_test_houses(
        spark,
        data_dir,
        OutputStore(spark, output_dir, "house_pls_scores"),
        PartialLeastSquares(components=4),
    )


@job
def house_umap_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a four-dimensional UMAP embedding on priced houses and apply it to both priced and unpriced houses."""
    houses = read_complete_houses(spark, data_dir)
    steps = [Standardise(), Umap(components=4, slack=NEIGHBOUR_SLACK)]
    return (
        Preprocessor.fit(houses.where(IS_TRAIN), "id", MEASUREMENT_COLUMNS, steps)
        .transform(houses)
        .drop("log_price")
    )


@job
def house_approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate 5-nearest-neighbour graph of houses from the standardised measurements."""
    houses = project(
        read_complete_houses(spark, data_dir), ["id", *MEASUREMENT_COLUMNS]
    )
    standardised = Preprocessor.fit(
        houses, "id", MEASUREMENT_COLUMNS, [Standardise()]
    ).transform(houses)
    return build_neighbour_graph(
        standardised, "id", MEASUREMENT_COLUMNS, 5, slack=NEIGHBOUR_SLACK
    )
