"""Regression and classification metrics, computed for any number of groups in one pass.

True values, predictions and scores are given as SQL expressions. So is ``weight``, a frequency weight giving the number
of identical observations that a row represents. Undefined metrics are null.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwise.functions.numbers import is_finite
from foldwise.functions.sql import (
    aggregate,
    array,
    to_sql_literal,
    derive,
    number,
    project,
    quote_all,
    explode_structs,
    struct,
)
from foldwise.functions.weights import count_where, mean
from foldwise.operators.correlation import correlation
from foldwise.operators.joins import join_group_values
from foldwise.operators.ordering import RangePartitionedTable

MIN_PROBABILITY = sys.float_info.epsilon

_SENSITIVITY = "try_divide(tp, tp + fn)"
_SPECIFICITY = "try_divide(tn, tn + fp)"
_CONFUSION_DETERMINANT = "(double(tp) * tn - double(fp) * fn)"
TWO_CLASS_METRICS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "kappa": f"try_divide(2 * {_CONFUSION_DETERMINANT}, double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))",
    "sensitivity": _SENSITIVITY,
    "specificity": _SPECIFICITY,
    "ppv": "try_divide(tp, tp + fp)",
    "npv": "try_divide(tn, tn + fn)",
    "mcc": f"try_divide({_CONFUSION_DETERMINANT}, sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))",
    "j_index": f"{_SENSITIVITY} + {_SPECIFICITY} - 1",
    "bal_accuracy": f"({_SENSITIVITY} + {_SPECIFICITY}) / 2",
    "detection_prevalence": "try_divide(tp + fp, tp + fp + fn + tn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}
_AUC_SQL = "try_divide(sum(events * (others_upto - others / 2)), double(sum(events)) * sum(others))"


def regression_metrics(
    df: DataFrame,
    truth: str,
    estimate: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute mse, rmse, mae, rsq (squared correlation) and mape (in percent, over ``n_nonzero`` non-zero actuals)."""
    pairs = derive(
        _cases(df, weight), _truth=f"double({truth})", _estimate=f"double({estimate})"
    )
    return aggregate(
        derive(
            pairs.where(is_finite("_truth", "_estimate")), _error="_truth - _estimate"
        ),
        by,
        n=count_where("true", weight),
        n_nonzero=count_where("_truth != 0", weight),
        mse=mean("_error * _error", weight),
        rmse=f"sqrt({mean('_error * _error', weight)})",
        mae=mean("abs(_error)", weight),
        rsq=f"pow({correlation('_truth', '_estimate', weight)}, 2)",
        mape=f"100 * {mean('abs(try_divide(_error, _truth))', weight)}",
    )


def two_class_metrics(
    df: DataFrame,
    is_event: str,
    is_predicted: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the confusion counts tp, fp, fn and tn, and every metric in ``TWO_CLASS_METRICS``."""
    counts = aggregate(
        derive(df, _event=is_event, _predicted=is_predicted),
        by,
        tp=count_where("_event AND _predicted", weight),
        fp=count_where("NOT _event AND _predicted", weight),
        fn=count_where("_event AND NOT _predicted", weight),
        tn=count_where("NOT _event AND NOT _predicted", weight),
    )
    return derive(counts, TWO_CLASS_METRICS)


def confusion_matrix(
    df: DataFrame,
    truth: str,
    prediction: str,
    classes: Sequence,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n`` of every (``truth``, ``prediction``) pair of ``classes``, including zero counts."""
    labels = build_class_array_sql(classes)
    n_classes = len(classes)
    row_idx, col_idx = (
        f"array_position({labels}, {label}) - 1" for label in (truth, prediction)
    )
    indexed = project(df, by, _t=row_idx, _p=col_idx, _weight=weight or "1")
    # Filter out unknown labels via an aggregate. Spark would push a direct filter down to the input rows and inline the
    # whole prediction expression into it, generating code too large for the JIT to compile.
    cell = f"max(if(_t >= 0 AND _p >= 0, int(_t * {n_classes} + _p), null))"
    counts = aggregate(indexed, [*by, "_t", "_p"], _cell=cell, n="sum(_weight)").where(
        "_cell IS NOT NULL"
    )
    count_maps = aggregate(
        counts, by, _known="map_from_entries(collect_list(struct(_cell, n)))"
    )
    grid = count_maps.selectExpr("*", f"posexplode({labels}) AS (_t, truth)")
    grid = grid.selectExpr("*", f"posexplode({labels}) AS (_p, prediction)")
    return project(
        grid,
        [*by, "truth", "prediction"],
        n=f"coalesce(try_element_at(_known, _t * {n_classes} + _p), 0)",
    )


def macro_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics from a confusion matrix with any number of classes.

    Accuracy, kappa and mcc use their multiclass definitions. The others are macro averages of the
    one-vs-rest values, over the classes for which they are defined.
    """
    as_truth = struct(
        _class="truth", tp="if(truth = prediction, n, 0)", actual="n", predicted="0L"
    )
    as_prediction = struct(_class="prediction", tp="0L", actual="0L", predicted="n")
    exploded = confusion.selectExpr(
        *quote_all(by), explode_structs([as_truth, as_prediction])
    )
    marginals = aggregate(
        exploded,
        [*by, "_class"],
        **{name: f"sum({name})" for name in ("tp", "actual", "predicted")},
    )
    totals = aggregate(
        marginals,
        by,
        size="sum(actual)",
        _classes="collect_list(struct(tp, actual, predicted))",
    )
    per_class = totals.selectExpr(*quote_all(by), "size", "inline(_classes)")
    per_class = derive(
        per_class,
        fp="predicted - tp",
        fn="actual - tp",
        tn="size - actual - predicted + tp",
    )
    covariance = "sum(double(size) * tp - double(actual) * predicted)"
    variances = {
        column: f"sum(double({column}) * (size - {column}))"
        for column in ("actual", "predicted")
    }
    metrics = {
        name: f"avg({formula})" for name, formula in TWO_CLASS_METRICS.items()
    } | {
        "accuracy": "try_divide(sum(tp), sum(actual))",
        "kappa": f"try_divide({covariance}, sum(double(actual) * (size - predicted)))",
        "mcc": f"try_divide({covariance}, sqrt({variances['actual']} * {variances['predicted']}))",
    }
    return aggregate(per_class, by, n="coalesce(sum(actual), 0)", **metrics)


def log_loss(
    df: DataFrame,
    truth: str,
    probabilities: str,
    classes: Sequence,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the mean of -ln(probability of the true class). ``probabilities`` is an array in ``classes`` order."""
    true_class_prob = f"get({probabilities}, int(array_position({build_class_array_sql(classes)}, {truth})) - 1)"
    scored = df.where(f"{truth} IS NOT NULL AND get({probabilities}, 0) IS NOT NULL")
    loss = f"-ln(greatest({true_class_prob}, {number(MIN_PROBABILITY)}))"
    return aggregate(scored, by, log_loss=mean(loss, weight))


def roc_curve(
    df: DataFrame,
    is_event: str,
    score: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute sensitivity and specificity of 'score >= threshold' at each distinct score, and the group ``roc_auc``."""
    cumulative = _compute_cumulative_counts(df, is_event, score, by, weight)
    return project(
        join_group_values(cumulative, aggregate(cumulative, by, roc_auc=_AUC_SQL), by),
        [*by, "threshold"],
        sensitivity="try_divide(events_total - events_upto + events, events_total)",
        specificity="try_divide(others_upto - others, others_total)",
        roc_auc="roc_auc",
    )


def roc_auc(
    df: DataFrame,
    is_event: str,
    score: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ROC AUC: the probability that an event scores higher than a non-event, with ties counting as half."""
    return aggregate(
        _compute_cumulative_counts(df, is_event, score, by, weight),
        by,
        roc_auc=_AUC_SQL,
    )


def class_roc_curves(
    df: DataFrame,
    truth: str,
    probabilities: str,
    classes: Sequence,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the one-vs-rest ROC curve of each class, identified by the ``level`` column."""
    exploded = _explode_by_class(df, truth, probabilities, classes, by, weight)
    return roc_curve(
        exploded, "_truth = level", "_score", [*by, "level"], weight and "_weight"
    )


def hand_till_auc(
    df: DataFrame,
    truth: str,
    probabilities: str,
    classes: Sequence,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the Hand and Till (2001) multiclass ``roc_auc``: the mean AUC over ordered pairs of observed classes."""
    labels = build_class_array_sql(classes)
    class_ids = range(max(len(classes), 1))
    counts = aggregate(
        _explode_by_class(df, truth, probabilities, classes, by, weight).where(
            "_score IS NOT NULL"
        ),
        [*by, "_place", "_score"],
        own="sum(if(_truth = level, _weight, 0))",
        **{
            f"c{j}": f"sum(if(_truth = get({labels}, {j}) AND _place != {j}, _weight, 0))"
            for j in class_ids
        },
    )
    cumulative = (
        RangePartitionedTable.by_value(counts, [*by, "_place"], ["_score"])
        .sums(**{f"c{j}": f"c{j}" for j in class_ids})
        .rows
    )
    auc_exprs = (
        f"try_divide(sum(own * (c{j}_upto - c{j} / 2)), double(sum(own)) * sum(c{j}))"
        for j in class_ids
    )
    pairwise_aucs = aggregate(cumulative, [*by, "_place"], _areas=array(auc_exprs))
    return aggregate(
        project(pairwise_aucs, by, _area="explode_outer(_areas)"),
        by,
        roc_auc="avg(_area)",
    )


def build_class_array_sql(classes: Sequence) -> str:
    """Build a SQL array literal of class labels, which must be all strings, all booleans or all integers."""
    element_type = (
        {bool: "boolean", int: "bigint"}.get(type(classes[0]), "string")
        if len(classes)
        else "string"
    )
    return to_sql_literal(list(classes), f"array<{element_type}>")


def _cases(df: DataFrame, weight: str | None) -> DataFrame:
    return df.where(f"{weight} > 0") if weight else df


def _explode_by_class(
    df: DataFrame,
    truth: str,
    probabilities: str,
    classes: Sequence,
    by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    rows = project(df, by, _truth=truth, _chances=probabilities, _weight=weight or "1")
    rows = rows.selectExpr(
        "*", f"posexplode({build_class_array_sql(classes)}) AS (_place, level)"
    )
    return derive(rows, _score="get(_chances, _place)").drop("_chances")


def _compute_cumulative_counts(
    df: DataFrame, is_event: str, score: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Count events and non-events at each distinct score, and add their running totals."""
    scored = derive(_cases(df, weight), _event=is_event, threshold=f"double({score})")
    scored = scored.where(
        "_event IS NOT NULL AND NOT isnan(threshold) AND threshold IS NOT NULL"
    )
    count_exprs = {
        "events": count_where("_event", weight),
        "others": count_where("NOT _event", weight),
    }
    counts = aggregate(scored, [*by, "threshold"], **count_exprs)
    return (
        RangePartitionedTable.by_value(counts, by, ["threshold"])
        .sums(events="events", others="others")
        .rows
    )
