"""Naive single-machine reference implementations of the library's computations."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np

from lendspark.schema import LOAN_FEATURES
from tests.support import read_records


class Preprocessor:
    """Fits imputation, scaling and one-hot encoding, and builds the design matrix. Column 0 is the intercept."""

    def __init__(self, rows: Sequence[dict]):
        self.numbers, self.codes, self.modes = {}, {}, {}
        for feature in LOAN_FEATURES.numeric:
            median = np.median(
                [row[feature] for row in rows if row[feature] is not None]
            )
            imputed = np.array(
                [median if row[feature] is None else row[feature] for row in rows]
            )
            self.numbers[feature] = (median, imputed.mean(), imputed.std() or 1.0)
        for feature in LOAN_FEATURES.categorical:
            counts = Counter(row[feature] for row in rows if row[feature] is not None)
            self.codes[feature] = sorted(counts)
            self.modes[feature] = min((-n, code) for code, n in counts.items())[1]
        self.names = ["intercept", *(f"num__{feature}" for feature in self.numbers)]
        self.names += [
            f"cat__{feature}_{code}"
            for feature, codes in self.codes.items()
            for code in codes
        ]

    def matrix(self, rows: Sequence[dict]) -> np.ndarray:
        columns = [np.ones(len(rows))]
        for feature, (median, mean, std) in self.numbers.items():
            imputed = np.array(
                [median if row[feature] is None else row[feature] for row in rows]
            )
            columns.append((imputed - mean) / std)
        for feature, codes in self.codes.items():
            imputed = [
                self.modes[feature] if row[feature] is None else row[feature]
                for row in rows
            ]
            columns += [[value == code for value in imputed] for code in codes]
        return np.column_stack(columns)

    def vector(self, coefs: Mapping[str, float]) -> np.ndarray:
        assert sorted(coefs) == sorted(self.names)
        return np.array([coefs[name] for name in self.names])


def labels(loans: Sequence[dict]) -> np.ndarray:
    return np.array([int(loan["target_raw"] == 2) for loan in loans])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def balanced(y: np.ndarray) -> np.ndarray:
    return len(y) / (2 * np.bincount(y)[y])


def objective(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    coefs: np.ndarray,
    l1: bool = False,
) -> float:
    """Return the regularization penalty plus the weighted log loss. `weights` include the factor C."""
    log_odds = x @ coefs
    penalty = np.abs(coefs).sum() if l1 else coefs @ coefs / 2
    return penalty + weights @ (np.logaddexp(0, log_odds) - y * log_odds)


def fit_l2(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    coefs = np.zeros(x.shape[1])
    for _ in range(30):
        probs = sigmoid(x @ coefs)
        gradient = coefs + x.T @ (weights * (probs - y))
        coefs -= np.linalg.solve(
            np.eye(len(coefs)) + (x.T * (weights * probs * (1 - probs))) @ x, gradient
        )
    assert np.abs(gradient).max() < 1e-7
    return coefs


def fit_l1(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, start: np.ndarray | None = None
) -> np.ndarray:
    """Fit L1 logistic regression by accelerated proximal gradient descent with gradient-based adaptive restarts."""
    scales = (weights @ x**2 + 1e-9) / 4
    step_sizes = (
        4 / scales / np.linalg.norm(x * np.sqrt(np.outer(weights, 1 / scales)), 2) ** 2
    )
    coefs = lookahead = np.zeros(x.shape[1]) if start is None else start
    n_steps = 0
    for _ in range(1_500):
        updated = lookahead - step_sizes * (
            x.T @ (weights * (sigmoid(x @ lookahead) - y))
        )
        prev_coefs = coefs
        coefs = np.sign(updated) * np.maximum(np.abs(updated) - step_sizes, 0)
        n_steps = (
            0
            if (lookahead - coefs) / step_sizes @ (coefs - prev_coefs) > 0
            else n_steps + 1
        )
        lookahead = coefs + n_steps / (n_steps + 3) * (coefs - prev_coefs)
    return coefs


def l1_lower_bound(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, coefs: np.ndarray
) -> float:
    """Return a lower bound on the L1 objective by evaluating its dual at a feasible point derived from `coefs`."""
    residuals = sigmoid(x @ coefs) - y
    dual_point = np.abs(residuals) / max(1.0, np.abs(x.T @ (weights * residuals)).max())
    return -weights @ (
        dual_point * np.log(dual_point) + (1 - dual_point) * np.log1p(-dual_point)
    )


def fit_and_score(
    train: Sequence[dict],
    test: Sequence[dict],
    c_value: float = 0.05,
    solver: Callable = fit_l2,
) -> tuple[dict, np.ndarray]:
    """Fit a class-balanced model and return its coefficients by name and the test loans' default probabilities."""
    preprocessor = Preprocessor(train)
    y = labels(train)
    coefs = solver(preprocessor.matrix(train), y, c_value * balanced(y))
    # Unlike a matrix product, a row-wise sum gives identical rows exactly the same score.
    return dict(zip(preprocessor.names, coefs)), sigmoid(
        (preprocessor.matrix(test) * coefs).sum(axis=1)
    )


def split_folds(loans: Sequence[dict]) -> dict[int, tuple[list[dict], list[dict]]]:
    """Return the (train, test) split for each of five stratified folds."""
    fold_by_id = {}
    for label in (False, True):
        ids = sorted(
            loan["loan_id"] for loan in loans if (loan["target_raw"] == 2) == label
        )
        fold_by_id |= {
            loan_id: fold
            for fold, chunk in enumerate(np.array_split(ids, 5), 1)
            for loan_id in chunk
        }
    return {
        fold: (
            [loan for loan in loans if fold_by_id[loan["loan_id"]] != fold],
            [loan for loan in loans if fold_by_id[loan["loan_id"]] == fold],
        )
        for fold in range(1, 6)
    }


def placements(scores: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the fraction of `reference` values below each score, counting ties as half."""
    ordered = np.sort(reference)
    return (
        np.searchsorted(ordered, scores, "left")
        + np.searchsorted(ordered, scores, "right")
    ) / (2 * len(reference))


def auc(y: np.ndarray, scores: np.ndarray) -> float | None:
    return (
        float(placements(scores[y == 1], scores[y == 0]).mean())
        if 0 < y.sum() < len(y)
        else None
    )


def headline_metrics(y: np.ndarray, scores: np.ndarray) -> dict[str, float | None]:
    precisions = [y[scores >= score].mean() for score in scores[y == 1]]
    ranking = {
        "roc_auc": auc(y, scores),
        "avg_precision": float(np.mean(precisions or 0)),
    }
    return {
        "n": len(y),
        "default_rate": float(y.mean()),
        **ranking,
        "brier": float(np.mean((scores - y) ** 2)),
    }


def confusion(y: np.ndarray, scores: np.ndarray, threshold: float) -> dict[str, float]:
    counts = dict(
        zip(
            ("tn", "fp", "fn", "tp"),
            np.bincount(2 * y + (scores >= threshold), minlength=4),
        )
    )
    return counts | {"accuracy": (counts["tn"] + counts["tp"]) / len(y)}


def rates_at_thresholds(
    y: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the false and true positive rates, using each distinct score and infinity as thresholds."""
    thresholds = np.append(np.unique(scores), np.inf)
    fpr, tpr = (
        1 - np.searchsorted(np.sort(group), thresholds) / len(group)
        for group in (scores[y == 0], scores[y == 1])
    )
    return fpr, tpr


def read_runs(data_dir: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the valid labels and scores for each run."""
    rows_by_run = defaultdict(list)
    for row in read_records(data_dir, "predictions"):
        if (
            row["y_true"] in (0, 1)
            and row["pd_default"] is not None
            and 0 <= row["pd_default"] <= 1
        ):
            rows_by_run[row["run_name"]].append((row["y_true"], row["pd_default"]))
    return {
        run: tuple(map(np.array, zip(*run_rows)))
        for run, run_rows in rows_by_run.items()
    }
