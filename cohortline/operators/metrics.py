"""Discrimination and calibration metrics for held-out predictions with a label ``y`` and a probability ``y_pred``.

Every metric accepts grouping columns, so it can be computed overall, per fold or per horizon. Rows are
pre-aggregated by distinct score and the cumulative counts are range-partitioned, so groups can be of any size.
Rows without a 0 or 1 label, or without a score in [0, 1], are excluded as invalid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cohortline.functions.survival import is_probability
from cohortline.operators.joins import lookup_join
from cohortline.operators.ranking import (
    BUCKET,
    with_running_totals,
    window_partition_expr,
    with_cut_buckets,
    with_range_buckets,
)
from cohortline.operators.sketches import approximate_cuts
from cohortline.presets import CANDIDATE_ROUNDS
from cohortline.session import new_output_dir
from cohortline.sources.sinks import write_parquet

# Threshold for the first point of the ROC curve; greater than any probability.
START_THRESHOLD = 2.0

# Count pairs as exact decimals: the count can overflow a bigint, and identical rankings must give identical AUCs.
_AUC_EXPR = (
    "try_divide(double(sum(CAST(neg AS DECIMAL(18, 0)) * CAST(2 * running_pos - pos AS DECIMAL(18, 0)))), "
    "2D * sum(pos) * sum(neg))"
)
_AVERAGE_PRECISION_EXPR = (
    "try_divide(sum(pos * (running_pos / (running_pos + running_neg))), sum(pos))"
)
_BRIER_EXPR = (
    "sum(pos * (1 - y_pred) * (1 - y_pred) + neg * y_pred * y_pred) / sum(pos + neg)"
)


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the rows that have a 0 or 1 label and a valid probability."""
    return predictions.filter(f"y IN (0, 1) AND {is_probability('y_pred')}")


def _cumulative_counts_by_score(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count positives and negatives per group and distinct score, with running totals in descending score order."""
    valid_df = filter_valid_predictions(predictions).selectExpr(
        *group_cols, "bigint(y) AS y", "-y_pred AS _descending"
    )
    counts_df = valid_df.groupBy(*group_cols, "_descending").agg(
        expr("sum(y) AS pos"), expr("sum(1 - y) AS neg")
    )
    bucketed_df = with_range_buckets(
        counts_df.withColumn("points", lit(1)), "_descending", like=valid_df.drop("y")
    )
    ranked_df = with_running_totals(
        bucketed_df, group_cols, ["_descending"], ["pos", "neg", "points"]
    )
    return ranked_df.selectExpr("* EXCEPT (_descending)", "abs(_descending) AS y_pred")


def compute_binary_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ``auc`` (ties count half), uninterpolated ``average_precision`` and ``brier``; null if undefined."""
    return (
        _cumulative_counts_by_score(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            expr("sum(pos + neg) AS n_rows"),
            expr("sum(pos) AS n_pos"),
            expr(f"{_AUC_EXPR} AS auc"),
            expr(f"{_AVERAGE_PRECISION_EXPR} AS average_precision"),
            expr(f"{_BRIER_EXPR} AS brier"),
        )
    )


def compute_roc_points(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the full ROC curve: the origin, then one point per distinct score in descending ``threshold`` order.

    ``pos`` and ``neg`` count the rows at exactly that score; ``tp`` and ``fp`` count those at or above it.
    """
    point = "struct(running_points AS point_no, y_pred AS threshold, running_pos AS tp, running_neg AS fp, pos, neg)"
    origin = f"struct(0L AS point_no, {START_THRESHOLD}D AS threshold, 0L AS tp, 0L AS fp, 0L AS pos, 0L AS neg)"
    roc_df = _cumulative_counts_by_score(predictions, group_cols).selectExpr(
        *group_cols,
        "total_pos",
        "total_neg",
        f"inline(IF(running_points = 1, array({origin}, {point}), array({point})))",
    )
    return roc_df.selectExpr(
        "* EXCEPT (total_pos, total_neg)",
        "try_divide(tp, total_pos) AS tpr",
        "try_divide(fp, total_neg) AS fpr",
    )


def compute_auc_from_roc(
    roc_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc`` from stored ``compute_roc_points`` output without re-ranking the scores."""
    return (
        roc_df.withColumnRenamed("tp", "running_pos")
        .groupBy(*group_cols)
        .agg(expr(f"{_AUC_EXPR} AS auc"))
    )


def summarize_cross_validation(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each metric's unweighted mean over the folds where it is defined, and the AUC's standard deviation."""
    return (
        compute_binary_metrics(predictions, [*group_cols, "fold"])
        .groupBy(*group_cols)
        .agg(
            expr("sum(n_rows) AS n_samples"),
            expr("int(count(*)) AS n_folds"),
            expr("avg(auc) AS cv_auc_mean"),
            expr("stddev_pop(auc) AS cv_auc_std"),
            expr("avg(average_precision) AS cv_aupr_mean"),
            expr("avg(brier) AS cv_brier_mean"),
        )
    )


def select_best_boosting_rounds(
    trials: DataFrame,
    group_cols: Sequence[str] = (),
    min_rounds: int = CANDIDATE_ROUNDS[0],
) -> DataFrame:
    """Select the ``rounds`` with the best held-out AUC per ``fold``, and their median per group for the final fit.

    Ties go to the fewest rounds. Folds with no AUC default to ``min_rounds``, also the lower bound on the final count.
    """
    best_df = (
        compute_binary_metrics(trials, [*group_cols, "fold", "rounds"])
        .groupBy(*group_cols, "fold")
        .agg(
            expr(
                f"nvl(max_by(rounds, IF(auc IS NULL, NULL, struct(auc, -rounds))), {min_rounds}) AS best_rounds"
            ),
            expr("max(auc) AS best_auc"),
        )
    )
    median_expr = f"percentile(best_rounds, 0.5) OVER (PARTITION BY {window_partition_expr(group_cols, 'fold')})"
    return best_df.selectExpr(
        "*", f"greatest(int(floor({median_expr})), {min_rounds}) AS final_rounds"
    )


def compute_calibration_bins(
    predictions: DataFrame, group_cols: Sequence[str] = (), bands: int = 10
) -> DataFrame:
    """Compare observed and predicted mortality in equal-width bins of predicted risk."""
    return (
        filter_valid_predictions(predictions)
        .groupBy(
            *group_cols,
            expr(f"int(least(floor(y_pred * {bands}), {bands - 1})) AS band"),
        )
        .agg(
            expr("count(*) AS n_patients"),
            expr("count_if(y = 1) AS n_deaths"),
            expr("avg(y) AS observed"),
            expr("avg(y_pred) AS predicted"),
            expr("avg((y_pred - y) * (y_pred - y)) AS brier"),
        )
    )


def compute_downsampled_roc(
    predictions: DataFrame, group_cols: Sequence[str], max_points: int = 1001
) -> DataFrame:
    """Return up to ``max_points`` exact ROC points as arrays, and the area under them, for each non-null group.

    Runs two passes, neither of which shuffles the scores. The first sketches quantiles of the positive-class scores;
    the second counts the rows at and between those thresholds. The area is exact at each threshold, and only about
    2 / ``max_points`` of the positives fall between adjacent ones, so the error bound is just over 1 / ``max_points``.
    """
    valid_df = filter_valid_predictions(predictions).select(*group_cols, "y", "y_pred")
    n_cuts = (max_points - 2) // 2
    # Materialize the thresholds so Spark has size statistics to decide whether to broadcast them.
    output_dir = new_output_dir(predictions.sparkSession, "roc-thresholds")
    thresholds_df = write_parquet(
        approximate_cuts(valid_df.filter("y = 1"), group_cols, "y_pred", n_cuts),
        output_dir,
    )
    bins_df = (
        with_cut_buckets(
            lookup_join(valid_df, thresholds_df, group_cols, "y_pred"),
            "y_pred",
            "cuts",
            n_cuts,
        )
        .groupBy(
            *group_cols,
            expr(f"2 * {BUCKET} - int(y_pred <=> get(cuts, {BUCKET} - 1)) AS bin"),
        )
        .agg(expr("count_if(y = 1) AS pos"), expr("count_if(y = 0) AS neg"))
    )
    desc_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY bin DESC)"
    curves_df = (
        bins_df.selectExpr(
            "*",
            f"sum(pos) {desc_window} AS running_pos",
            f"sum(neg) {desc_window} AS running_neg",
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(pos) AS n_pos"),
            expr("sum(neg) AS n_neg"),
            expr(f"{_AUC_EXPR} AS auc_estimate"),
            expr(
                "sort_array(collect_list(struct(running_neg, running_pos))) AS points"
            ),
        )
    )
    rate_exprs = [
        f"IF(auc_estimate IS NULL, NULL, array(0D) || transform(points, _point -> _point.running_{label} / n_{label})) "
        f"AS {rate}"
        for rate, label in (("fpr", "neg"), ("tpr", "pos"))
    ]
    return curves_df.selectExpr("* EXCEPT (points)", *rate_exprs)
