"""Grid search over penalties, scored by cross-validated ROC-AUC."""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendspark.learning.packing import checksum, unpack
from lendspark.learning.training import C_VALUES, Fit, FitRequest, Trainer, trainer_for
from lendspark.model import Penalty, RiskModel
from lendspark.operators.bulk_auc import compute_auc_per_model
from lendspark.operators.sampling import N_FOLDS, with_folds
from lendspark.runtime import create_local_dataframe
from lendspark.schema import LOAN_FEATURES, FeatureSpec
from lendspark.sources.files import create_append_writer, join_path, read_or_empty

_log = logging.getLogger(__name__)

CANDIDATES = tuple(
    Penalty(c_value, l1_ratio) for c_value in C_VALUES for l1_ratio in (0.0, 1.0)
)

FoldScores = dict[tuple[Penalty, int], float | None]

_SCORES_SCHEMA = "c_value double, l1_ratio double, fold int, fold_auc double"


@dataclass(frozen=True)
class SearchResult:
    """Validation AUC per candidate and fold, fold sizes, and the best candidate refitted on all rows."""

    scores: FoldScores
    fold_sizes: Mapping[int, int]
    best: Fit

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per candidate and fold."""
        mean_aucs = mean_scores(self.scores)
        best_penalty = self.best.model.penalty
        return create_local_dataframe(
            spark,
            [
                (
                    p.c_value,
                    p.l1_ratio,
                    fold,
                    self.fold_sizes[fold],
                    auc,
                    mean_aucs[p],
                    p == best_penalty,
                )
                for (p, fold), auc in sorted(self.scores.items())
            ],
            """c_value double, l1_ratio double, fold int, n_validation bigint,
               fold_auc double, mean_auc double, is_best boolean""",
        )


def search_penalties(
    df: DataFrame,
    id_cols: Sequence[str],
    candidates: Sequence[Penalty] = CANDIDATES,
    n_folds: int = N_FOLDS,
    spec: FeatureSpec = LOAN_FEATURES,
    progress_folder: str | None = None,
) -> SearchResult:
    """Cross-validate the candidates on stratified folds assigned in `id_cols` order, and refit the best on all rows.

    Imputation, scaling, category encoding and class weights are refitted for each fold. The candidate with the
    highest mean AUC is selected, with ties broken by the smallest `c_value`, then the smallest `l1_ratio`.

    Candidates with the same `l1_ratio` are fitted together on all folds. Their scores are checkpointed to
    `progress_folder`, keyed by a fingerprint of the data, so a rerun on the same data skips completed fits.
    """
    folds = range(1, n_folds + 1)
    # Training set 0 contains all rows; training set k holds out fold k.
    training_sets = [
        [fold for fold in folds if fold != held_out] for held_out in (0, *folds)
    ]
    folds_df = with_folds(df, id_cols, n_folds).withColumnRenamed("fold", "cohort")
    with trainer_for(folds_df, training_sets, spec) as trainer:
        checkpoint_path = progress_folder and join_path(
            progress_folder, _fingerprint(trainer)
        )
        saved_scores = (
            _read_scores(df.sparkSession, checkpoint_path) if checkpoint_path else {}
        )
        grid = [(penalty, fold) for penalty in candidates for fold in folds]
        scores = {key: saved_scores[key] for key in grid if key in saved_scores}
        _log.info("%d of %d fold scores are stored already", len(scores), len(grid))

        models: dict[tuple[Penalty, int], RiskModel] = {}
        for l1_ratio in sorted({penalty.l1_ratio for penalty in candidates}):
            pending = [
                key for key in grid if key[0].l1_ratio == l1_ratio and key not in scores
            ]
            if not pending:
                continue
            requests = [
                FitRequest(fold, p, models.get((Penalty(p.c_value), fold)))
                for p, fold in pending
            ]
            new_models = {
                key: fit.model
                for key, fit in zip(pending, trainer.fit(requests), strict=True)
            }
            new_scores = _evaluate_folds(trainer, new_models)
            if checkpoint_path:
                _append_scores(df.sparkSession, checkpoint_path, new_scores)
            models |= new_models
            scores |= new_scores

        best_penalty = select_best_candidate(scores)
        _log.info("refitting the winner, %s", best_penalty)
        [best_fit] = trainer.fit(
            [FitRequest(0, best_penalty, models.get((best_penalty, 1)))]
        )
        return SearchResult(
            scores,
            {fold: trainer.class_sizes([fold]).total() for fold in folds},
            best_fit,
        )


def mean_scores(scores: FoldScores) -> dict[Penalty, float | None]:
    """Return each candidate's unweighted mean AUC across folds, or None if a single-class fold has no AUC."""
    aucs_by_penalty: dict[Penalty, list] = {}
    for (penalty, _), auc in scores.items():
        aucs_by_penalty.setdefault(penalty, []).append(auc)
    return {
        penalty: None if None in aucs else fmean(aucs)
        for penalty, aucs in aucs_by_penalty.items()
    }


def select_best_candidate(scores: FoldScores) -> Penalty:
    mean_aucs = mean_scores(scores)
    return max(
        sorted(mean_aucs),
        key=lambda penalty: (
            -math.inf if mean_aucs[penalty] is None else mean_aucs[penalty]
        ),
    )


def _evaluate_folds(
    trainer: Trainer, models: Mapping[tuple[Penalty, int], RiskModel]
) -> FoldScores:
    """Compute the exact AUC of every model on its held-out fold in a single job."""
    encoding = trainer.encoding
    layouts = {
        fold: encoding.layout(model.design) for (_, fold), model in models.items()
    }
    fold_coefs = [
        (fold, encoding.to_vector(model)) for (_, fold), model in models.items()
    ]

    def score(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for cohort, rows in unpack(batches):
            if cohort in layouts:
                matrix = layouts[cohort].matrix(rows)
                labels = rows["is_default"].to_numpy()
                for model_no, (fold, coefs) in enumerate(fold_coefs):
                    if fold == cohort:
                        yield model_no, labels, matrix.times(coefs)

    max_fold_size = max(trainer.class_sizes([fold]).total() for _, fold in models)
    return dict(
        zip(
            models,
            compute_auc_per_model(trainer.packed, score, len(models), max_fold_size),
            strict=True,
        )
    )


def _fingerprint(trainer: Trainer) -> str:
    """Hash the training rows and their fold assignments, so that stale scores are not reused when the data changes."""
    return hashlib.sha256(
        repr((checksum(trainer.packed), trainer.encoding.slots)).encode()
    ).hexdigest()[:16]


def _read_scores(spark: SparkSession, path: str) -> FoldScores:
    rows = read_or_empty(spark, path, _SCORES_SCHEMA).collect()
    return {
        (Penalty(row.c_value, row.l1_ratio), row.fold): row.fold_auc for row in rows
    }


def _append_scores(spark: SparkSession, path: str, scores: FoldScores) -> None:
    rows = [
        (penalty.c_value, penalty.l1_ratio, fold, auc)
        for (penalty, fold), auc in scores.items()
    ]
    create_append_writer(
        create_local_dataframe(spark, rows, _SCORES_SCHEMA).coalesce(1)
    ).parquet(path)
