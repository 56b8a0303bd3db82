"""Model audits: group fairness, feature ablation, review band sweeps and champion/challenger swap sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.credit import STANDARD_BAND, ReviewBand
from lendspark.functions.numbers import logistic, floor_percent, safe_divide
from lendspark.functions.sql import array, literal, named_columns, struct, total
from lendspark.model import RiskModel
from lendspark.operators.bulk_auc import compute_auc_per_model
from lendspark.operators.ordering import bound_row_count, with_group_aggregates
from lendspark.operators.profiling import aggregate_by_feature
from lendspark.operators.projections import select_with_optimizer_barrier
from lendspark.operators.scoring import score_with_models
from lendspark.runtime import run_concurrently, create_local_dataframe, materialize

# Maps each protected feature to the SQL expression that assigns a loan to a group for fairness comparisons.
PROTECTED_GROUPS = {
    "personal_status_sex": "personal_status_sex",
    "foreign_worker": "foreign_worker",
    "age": "CASE WHEN age < 25 THEN 'under_25' WHEN age < 60 THEN '25_to_59' WHEN age >= 60 THEN '60_plus' END",
}


def compute_group_fairness(
    scored_loans: DataFrame,
    band: ReviewBand = STANDARD_BAND,
    groups: Mapping[str, str] = PROTECTED_GROUPS,
) -> DataFrame:
    """Compute approval and error rates per group.

    `impact_ratio` is the group's approval rate divided by that of the feature's largest group.
    """
    counts = aggregate_by_feature(
        scored_loans,
        groups,
        n_approved=f"count_if({band.approves()})",
        n_defaults="sum(is_default)",
        n_good_declined=f"count_if(is_default = 0 AND {band.declines()})",
        n_defaults_approved=f"count_if(is_default = 1 AND {band.approves()})",
    )
    counts = materialize(counts)
    sort_key = struct(
        smallness="-n",
        is_null="value IS NULL",
        name="value",
        approval_rate="n_approved / n",
    )
    return with_group_aggregates(
        counts, ["feature"], bound_row_count(counts), largest=f"min({sort_key})"
    ).select(
        "feature",
        *named_columns(
            group_name="value",
            n_loans="n",
            approval_rate="n_approved / n",
            impact_ratio=safe_divide("n_approved / n", "largest.approval_rate"),
            good_declined_rate=safe_divide("n_good_declined", "n - n_defaults"),
            default_approved_rate=safe_divide("n_defaults_approved", "n_defaults"),
        ),
    )


def ablate_features(
    loans: DataFrame, model: RiskModel, band: ReviewBand = STANDARD_BAND
) -> DataFrame:
    """Measure how AUC, PD and decisions change when each feature is treated as missing, without refitting.

    For AUC, each variant's log-odds are recomputed from scratch rather than adjusted by a delta, so loans that
    differ only in the ablated feature tie exactly. A loan whose feature already equals the fill value keeps an
    identical score when that feature is ablated, and the score is shuffled only once for all such variants.
    """
    spark = loans.sparkSession
    features = model.spec.features
    imputed = {feature: model.contribution_if_missing(feature) for feature in features}
    # Use a plain projection so that, when it is sampled, it is evaluated only for the sampled rows.
    contributions = loans.select(
        "is_default", *named_columns(**{f: model.contribution(f) for f in features})
    )

    def score_variants(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            observed = {feature: batch[feature].to_numpy() for feature in features}
            intercepts = np.full(batch.num_rows, model.intercept)
            for variant_no, ablated_feature in enumerate([None, *features]):
                log_odds = sum(
                    (
                        imputed[f] if f == ablated_feature else observed[f]
                        for f in features
                    ),
                    intercepts,
                )
                with np.errstate(over="ignore"):
                    scores = 1 / (1 + np.exp(-log_odds))
                yield variant_no, batch["is_default"].to_numpy(), scores

    log_odds = total([literal(model.intercept), *features])
    shifts = array(f"{literal(imputed[feature])} - {feature}" for feature in features)
    decision_changed = " OR ".join(
        f"{rule('pd_default')} <> {rule('base_pd')}"
        for rule in (band.approves, band.declines)
    )
    evaluated = select_with_optimizer_barrier(contributions, *features)
    changes = (
        select_with_optimizer_barrier(
            evaluated, log_odds=log_odds, base_pd=logistic(log_odds), shifts=shifts
        )
        .selectExpr("*", "posexplode(shifts) AS (feature_no, shift)")
        .select("*", *named_columns(pd_default=logistic("log_odds + shift")))
        .groupBy("feature_no")
        .agg(
            *named_columns(
                mean_change="avg(abs(pd_default - base_pd))",
                n_changed=f"count_if({decision_changed})",
            )
        )
    )
    n_variants = 1 + len(features)
    (base_auc, *ablated_aucs), change_rows = run_concurrently(
        spark,
        lambda: compute_auc_per_model(
            contributions,
            score_variants,
            n_variants,
            loans.count(),
            family_size=n_variants,
        ),
        changes.collect,
    )
    return create_local_dataframe(
        spark,
        [
            (features[index], base_auc, ablated_aucs[index], *metrics)
            for index, *metrics in sorted(change_rows)
        ],
        "feature string, base_auc double, ablated_auc double, mean_abs_change double, n_decisions_changed bigint",
    )


def sweep_bands(scored_loans: DataFrame) -> DataFrame:
    """Compute decision counts and default rates for every review band with whole-percent thresholds.

    Loans are aggregated once into 101 PD buckets. All 5,151 bands are derived from differences of cumulative sums.
    """
    buckets = scored_loans.groupBy(
        *named_columns(level=floor_percent("pd_default"))
    ).agg(
        *named_columns(
            n="count(*)",
            defaults="sum(is_default)",
            amount="sum(coalesce(credit_amount, 0))",
        )
    )
    dtypes = dict(buckets.dtypes)

    def prefix_sums_expr(measure: str) -> str:
        merge_expr = (
            f"(total, entry) -> total + IF(entry.level < pct, entry.{measure}, 0)"
        )
        return f"transform(sequence(0, 101), pct -> aggregate(levels, CAST(0 AS {dtypes[measure]}), {merge_expr}))"

    bands = (
        buckets.selectExpr("collect_list(struct(*)) AS levels")
        .select(
            *named_columns(
                **{
                    measure: prefix_sums_expr(measure)
                    for measure in ("n", "defaults", "amount")
                }
            )
        )
        .selectExpr("*", "explode(sequence(0, 100)) AS low_pct")
        .selectExpr("*", "explode(sequence(low_pct, 100)) AS high_pct")
    )
    ranges = {
        "approve": ("0", "low_pct"),
        "review": ("low_pct", "high_pct"),
        "decline": ("high_pct", "101"),
    }
    counts = {
        f"n_{decision}": f"n[{end}] - n[{start}]"
        for decision, (start, end) in ranges.items()
    }
    rates = {
        f"{decision}_default_rate": safe_divide(
            f"defaults[{end}] - defaults[{start}]", counts[f"n_{decision}"]
        )
        for decision, (start, end) in ranges.items()
    }
    return bands.select(
        "low_pct",
        "high_pct",
        *named_columns(**counts, **rates, approved_amount="amount[low_pct]"),
    )


def count_decision_swaps(
    loans: DataFrame,
    champion: RiskModel,
    challengers: Mapping[str, RiskModel],
    band: ReviewBand = STANDARD_BAND,
) -> DataFrame:
    """Count loans by champion and challenger decision for each challenger, scoring all models in one pass."""
    models = [champion, *challengers.values()]
    names = ["", *challengers]
    challenger_indices = (
        f"explode(slice(sequence(0, {len(challengers)}), 2, {len(challengers)}))"
    )
    return (
        score_with_models(
            loans,
            models,
            ["is_default"],
            challenger_indices,
            champion_pd="0",
            model_pd="model_no",
        )
        .groupBy(
            "model_no",
            *named_columns(
                champion_decision=band.decision("champion_pd"),
                model_decision=band.decision("model_pd"),
            ),
        )
        .agg(
            *named_columns(
                n_loans="count(*)",
                default_rate="avg(is_default)",
                champion_mean_pd="avg(champion_pd)",
                model_mean_pd="avg(model_pd)",
            )
        )
        .selectExpr(f"{literal(names)}[model_no] AS model_name", "* EXCEPT (model_no)")
    )
