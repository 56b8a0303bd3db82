"""Model performance monitoring over streams of predictions and outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.credit import (
    REPORT_THRESHOLDS,
    STANDARD_BAND,
    ReviewBand,
    is_default,
)
from lendspark.functions.sql import array, named_columns, positional_struct, struct
from lendspark.model import RiskModel
from lendspark.operators.confusion import (
    CONFUSION_CELLS,
    RATE_EXPRS,
    confusion_cell_exprs,
)
from lendspark.operators.joins import lookup_join
from lendspark.operators.ordering import get_latest_per_key
from lendspark.operators.outcomes import REPORT_ORDER, standing_reports
from lendspark.operators.ranking import filter_valid_predictions
from lendspark.operators.scoring import with_decision, with_pd
from lendspark.runtime import cached
from lendspark.sources.files import join_path
from lendspark.sources.keyed_table import KeyedTable
from lendspark.sources.stored_portfolio import open_latest_report_table
from lendspark.streaming.runner import require_unchanged, run_stream

_CONFUSION_SCHEMA = """run_name string, threshold_pct int, tn bigint, fp bigint, fn bigint, tp bigint,
    accuracy double, brier double"""
_BACKTEST_SCHEMA = "decision string, n_loans bigint, n_defaults bigint, pd_sum double"


class PredictionMonitor:
    """Tracks cumulative confusion matrix counts and the Brier score for each run."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Sequence[float] = REPORT_THRESHOLDS,
    ):
        self._folder = folder
        self._thresholds = thresholds
        self._table = KeyedTable(
            spark,
            join_path(folder, "figures"),
            _CONFUSION_SCHEMA,
            _latest_per_threshold,
        )

    def follow(self, predictions: DataFrame, interval: str | None = None) -> None:
        """Update metrics from the stream. State is one aggregate row per run; each batch writes only changed runs."""
        cells_expr = array(
            struct(threshold_pct=str(round(100 * t)), **confusion_cell_exprs(t))
            for t in self._thresholds
        )
        running_metrics = (
            filter_valid_predictions(predictions)
            .groupBy("run_name")
            .agg(
                *named_columns(
                    cells=cells_expr, brier="avg(pow(pd_default - y_true, 2))"
                )
            )
        )

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            if self._table.has(str(batch_no)):
                # A replayed batch must still be evaluated so that Spark commits its state store updates.
                batch.write.format("noop").mode("append").save()
            else:
                metrics = batch.selectExpr("run_name", "inline(cells)", "brier")
                self._table.upsert(
                    str(batch_no),
                    metrics.select(
                        "*", *named_columns(accuracy=RATE_EXPRS["accuracy"])
                    ),
                )

        run_stream(
            running_metrics, self._folder, process_batch, interval, output_mode="update"
        )

    def read(self) -> DataFrame:
        return self._table.read()


class OutcomeBacktest:
    """Aggregates reported outcomes by the model's decision for each loan. Corrections replace earlier reports."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._standing = open_latest_report_table(
            spark, join_path(folder, "standing_reports")
        )
        self._figures = KeyedTable(
            spark, join_path(folder, "figures"), _BACKTEST_SCHEMA, _sum_per_decision
        )

    def follow(
        self,
        reports: DataFrame,
        portfolio: DataFrame,
        model: RiskModel,
        band: ReviewBand = STANDARD_BAND,
        interval: str | None = None,
    ) -> None:
        """Update the metrics incrementally, applying only the deltas for the loans in each batch.

        A correction must map to the same decision as the original report, so `model` and `band` cannot change.
        """
        config_fingerprint = f"{model.digest()}-{float(band.low)}-{float(band.high)}"
        require_unchanged(
            reports.sparkSession, self._folder, "model_and_band", config_fingerprint
        )
        scored_loans = with_decision(with_pd(portfolio, model), band).select(
            "loan_id", "decision", "pd_default"
        )

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            with cached(standing_reports(batch)) as incoming, cached(
                self._changes(incoming)
            ) as loan_deltas:
                metric_deltas = lookup_join(
                    scored_loans, loan_deltas, ["loan_id"]
                ).selectExpr(
                    "decision",
                    "n_loans",
                    "n_defaults",
                    "n_loans * pd_default AS pd_sum",
                )
                # Upsert the metrics first, because the deltas depend on the report table's state before this batch.
                self._figures.upsert(str(batch_no), metric_deltas)
                self._standing.upsert(str(batch_no), incoming)

        with cached(scored_loans):
            run_stream(reports, self._folder, process_batch, interval)

    def read(self) -> DataFrame:
        return self._figures.read().selectExpr(
            "* EXCEPT (pd_sum)",
            "n_defaults / n_loans AS default_rate",
            "pd_sum / n_loans AS mean_pd",
        )

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Compute the deltas to the reported loan count and default count for each loan in the batch."""
        existing = self._standing.read(only=incoming.select("loan_id"))
        combined = incoming.selectExpr("*", "0 AS is_earlier").unionByName(
            existing.selectExpr("*", "1 AS is_earlier")
        )
        latest_label_expr = f"max_by({is_default()}, {positional_struct(REPORT_ORDER)})"
        return combined.groupBy("loan_id").agg(
            *named_columns(
                n_loans="1 - sum(is_earlier)",
                n_defaults=f"{latest_label_expr} - sum(is_earlier * {is_default()})",
            )
        )


def _latest_per_threshold(figures: DataFrame) -> DataFrame:
    """Return the latest row per run and threshold. Counts only increase, so the highest total is the latest."""
    return get_latest_per_key(
        figures, ["run_name", "threshold_pct"], [" + ".join(CONFUSION_CELLS)]
    )


def _sum_per_decision(rows: DataFrame) -> DataFrame:
    return rows.groupBy("decision").agg(
        *named_columns(**{m: f"sum({m})" for m in ("n_loans", "n_defaults", "pd_sum")})
    )
