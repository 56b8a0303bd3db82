"""Holdout performance comparisons between runs and across portfolio segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.credit import DEFAULT_THRESHOLD, predicts_default
from lendspark.functions.numbers import safe_divide
from lendspark.functions.sql import array, literal, named_columns
from lendspark.operators import ranking
from lendspark.operators.joins import lookup_join
from lendspark.operators.ordering import bound_row_count
from lendspark.runtime import materialize
from lendspark.schema import SEGMENT_FEATURES

MAIN_RUN = "main"


def compare_with_main(
    predictions: DataFrame,
    main_run: str = MAIN_RUN,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare each run's AUC with the main run's on the loans both scored, using the main run's labels.

    `diff_se` is the paired standard error of DeLong, DeLong and Clarke-Pearson (1988). It requires only each
    loan's placement value: the fraction of the opposite class that it is ranked correctly against. Placement
    values are computed from running totals rather than pairwise comparisons.
    """
    paired = materialize(_join_with_main_run(predictions, main_run))
    stacked_scores = paired.selectExpr(
        "run_name", "y_true", "posexplode(array(run_pd, main_pd)) AS (side, pd_default)"
    )
    placements = materialize(
        ranking.build_score_table(
            stacked_scores, ["run_name", "side"], at_most=bound_row_count(paired)
        ).select(
            "run_name",
            "side",
            "score",
            *named_columns(
                of_default=safe_divide("neg_through - neg / 2", "neg_total"),
                of_good=safe_divide("tp - pos / 2", "pos_total"),
            ),
        )
    )
    enriched = paired
    for side, prefix in enumerate(("run", "main")):
        side_placements = (
            placements.filter(f"side = {side}")
            .drop("side")
            .withColumnRenamed("score", f"{prefix}_pd")
        )
        placement = named_columns(
            **{f"{prefix}_placement": "IF(y_true = 1, of_default, of_good)"}
        )
        enriched = lookup_join(
            enriched, side_placements, ["run_name", f"{prefix}_pd"]
        ).select(*enriched.columns, *placement)

    def variance_of_mean_expr(label: int) -> str:
        difference = f"IF(y_true = {label}, run_placement - main_placement, NULL)"
        return safe_divide(f"var_samp({difference})", f"count_if(y_true = {label})")

    is_flipped = f"{predicts_default('run_pd', threshold)} <> {predicts_default('main_pd', threshold)}"
    return enriched.groupBy("run_name").agg(
        *named_columns(
            n_shared="count(*)",
            run_auc="avg(IF(y_true = 1, run_placement, NULL))",
            main_auc="avg(IF(y_true = 1, main_placement, NULL))",
            diff_se=f"sqrt({variance_of_mean_expr(1)} + {variance_of_mean_expr(0)})",
            n_flipped=f"count_if({is_flipped})",
        )
    )


def evaluate_by_segment(
    predictions: DataFrame, loans: DataFrame, features: Sequence[str] = SEGMENT_FEATURES
) -> DataFrame:
    """Compute each run's row count, default rate, mean PD, Brier score and AUC per category code of `features`."""
    scores = predictions.filter("loan_id IS NOT NULL")
    segmented = lookup_join(
        scores, loans.select("loan_id", *features), ["loan_id"]
    ).selectExpr(
        "run_name",
        "y_true",
        "pd_default",
        f"posexplode({array(features)}) AS (feature_no, code)",
    )
    metrics = ranking.compute_performance_metrics(
        segmented, ["run_name", "feature_no", "code"], at_most=bound_row_count(scores)
    )
    feature = named_columns(feature=f"{literal(list(features))}[feature_no]")
    return metrics.select(
        "run_name", *feature, "code", "n", "default_rate", "mean_pd", "brier", "roc_auc"
    )


def _join_with_main_run(predictions: DataFrame, main_run: str) -> DataFrame:
    """Join the other runs to the main run on `loan_id`, returning one row per run and shared loan.

    Loans are deduplicated within each run by keeping the highest score, with ties broken by the highest label.
    """
    deduped = (
        predictions.filter("loan_id IS NOT NULL")
        .groupBy("run_name", "loan_id")
        .agg(
            *named_columns(
                score="max(pd_default)",
                default_score="max(IF(y_true = 1, pd_default, NULL))",
            )
        )
    )
    is_main = f"run_name = {literal(main_run)}"
    main_scores = deduped.filter(is_main).select(
        "loan_id",
        *named_columns(main_pd="score", y_true="int(score <=> default_score)"),
    )
    other_scores = deduped.filter(f"NOT {is_main}").select(
        "run_name", "loan_id", *named_columns(run_pd="score")
    )
    return other_scores.join(main_scores, "loan_id")
