"""Retrain and publish the model as new outcome reports arrive."""

from __future__ import annotations

from contextlib import closing
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lendspark.errors import MissingModelError
from lendspark.learning.encoding import Encoding
from lendspark.learning.training import (
    SELECTED_PENALTY,
    Fit,
    FitRequest,
    trainer_for_encoded,
)
from lendspark.model import Design, Penalty
from lendspark.operators.outcomes import (
    apply_reports,
    merge_latest_reports,
    partition_for_report_join,
    standing_reports,
)
from lendspark.operators.preprocessing import fit_design
from lendspark.operators.scoring import with_label
from lendspark.runtime import cached, create_local_dataframe, materialize
from lendspark.sources.files import (
    join_path,
    find_latest_complete_version,
    create_overwrite_writer,
)
from lendspark.sources.keyed_table import COMPACTION_THRESHOLD, KeyedTable
from lendspark.sources.models import load_model, save_model
from lendspark.sources.stored_portfolio import open_latest_report_table
from lendspark.streaming.runner import run_stream

_SUMMARY = "fit_summary"
_SUMMARY_SCHEMA = "objective double, n_rows bigint, n_defaults bigint"


class LatestReportCache:
    """An executor-side cache of the latest-report table, partitioned by loan ID.

    Reports that arrive after the cached snapshot are buffered separately and joined to it, so only they are shuffled.
    The snapshot is reloaded every few batches, at the same frequency as the backing table is compacted.
    """

    def __init__(self, report_table: KeyedTable, prepared_loans: DataFrame):
        self._stored = report_table
        self._loan_ids = prepared_loans.select("loan_id").distinct()
        self._copy: DataFrame | None = None
        self._recent: list[DataFrame] = []

    def upsert(self, batch_name: str, reports: DataFrame) -> DataFrame:
        """Upsert a batch of reports and return the latest report per loan, with null fields for loans without one."""
        self._stored.upsert(batch_name, reports)
        if self._copy is not None and len(self._recent) < COMPACTION_THRESHOLD:
            self._recent.append(materialize(standing_reports(reports)))
            return merge_latest_reports(
                self._copy, standing_reports(reduce(DataFrame.union, self._recent))
            )
        self.close()
        self._copy, self._recent = (
            self._loan_ids.join(self._stored.read(), "loan_id", "left").persist(),
            [],
        )
        return self._copy

    def close(self) -> None:
        if self._copy is not None:
            self._copy.unpersist()


class VersionedModelStore:
    """A model store with one directory per version. The latest complete version is the published model.

    The summary is written last and acts as the commit marker, so readers never see a partially written model.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, penalty: Penalty = SELECTED_PENALTY
    ):
        self._spark = spark
        self._folder = base_dir
        self._penalty = penalty
        self._versions = join_path(base_dir, "models")
        self._standing = open_latest_report_table(
            spark, join_path(base_dir, "standing_reports")
        )

    def follow(
        self, reports: DataFrame, loans: DataFrame, interval: str | None = None
    ) -> None:
        """Retrain after each micro-batch of reports. If there are no reports, train on the loan book's outcomes.

        Reports only change labels, so each run fits the design and encodes the loans once, and each fit warm-starts
        from the previous model. Loans and latest reports are co-partitioned, so a batch shuffles only new reports.
        """
        design = fit_design(loans)
        encoded_loans = Encoding([design]).encode(loans, ["loan_id", "target_raw"])
        with (
            cached(partition_for_report_join(encoded_loans)) as prepared_loans,
            closing(LatestReportCache(self._standing, prepared_loans)) as cache,
        ):

            def publish_initial_model() -> None:
                if self.published_folder() is None:
                    self._publish(with_label(prepared_loans), design, version=0)

            def retrain(batch_df: DataFrame, batch_id: int) -> None:
                self._publish(
                    apply_reports(
                        prepared_loans, cache.upsert(str(batch_id), batch_df)
                    ),
                    design,
                    batch_id + 1,
                )

            if interval:
                publish_initial_model()
            run_stream(reports, self._folder, retrain, interval)
            publish_initial_model()

    def published_folder(self) -> str | None:
        """Return the published model's directory for use with `load_model`, or None if there is none."""
        return find_latest_complete_version(self._spark, self._versions, _SUMMARY)

    def read(self) -> Fit:
        model_dir = self.published_folder()
        if model_dir is None:
            raise MissingModelError(f"no model has been published in {self._versions}")
        summary = (
            self._spark.read.schema(_SUMMARY_SCHEMA)
            .parquet(join_path(model_dir, _SUMMARY))
            .first()
        )
        return Fit(load_model(self._spark, model_dir), *summary)

    def _publish(self, encoded_loans: DataFrame, design: Design, version: int) -> None:
        model_dir = join_path(self._versions, f"{version:010d}")
        previous_dir = self.published_folder()
        if model_dir == previous_dir:
            return
        warm_start = load_model(self._spark, previous_dir) if previous_dir else None
        train_df = encoded_loans.selectExpr(
            "0 AS cohort", "is_default", *design.spec.features
        )
        with trainer_for_encoded(
            train_df, Encoding([design]), [[0]], [design]
        ) as trainer:
            [fit] = trainer.fit([FitRequest(0, self._penalty, warm_start)])
        save_model(self._spark, fit.model, model_dir)
        summary = create_local_dataframe(
            self._spark, [(fit.objective, fit.n_rows, fit.n_defaults)], _SUMMARY_SCHEMA
        )
        create_overwrite_writer(summary).parquet(join_path(model_dir, _SUMMARY))
