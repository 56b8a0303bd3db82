"""Save and load models using a folder's `risk_models` and `model_terms` tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession

from lendspark.errors import MissingModelError
from lendspark.functions.sql import literal
from lendspark.model import MAX_TERMS, Design, Penalty, RiskModel, Term
from lendspark.runtime import collect_bounded, run_concurrently, create_local_dataframe
from lendspark.schema import LOAN_FEATURES, FeatureSpec
from lendspark.sources.csv_files import write_coefficients
from lendspark.sources.files import (
    join_path,
    exists,
    find_latest_complete_version,
    list_names,
    create_overwrite_writer,
)
from lendspark.sources.tables import SCHEMAS, table_path

CHAMPION = "champion"

_RELEASES = "releases"
_RELEASE_METRICS = "metrics"

# Both tables store the model's digest, so rows from different saves are never combined into one model.
_SCHEMAS = {
    table: f"{SCHEMAS[table]}, digest string"
    for table in ("risk_models", "model_terms")
}


def save_model(
    spark: SparkSession, model: RiskModel, folder: str, name: str = CHAMPION
) -> None:
    """Save `model` to `folder`, overwriting any existing models."""
    digest = model.digest()
    rows_by_table = {
        "risk_models": [
            (
                name,
                model.penalty.c_value,
                model.penalty.l1_ratio,
                model.intercept,
                digest,
            )
        ],
        "model_terms": [
            (
                name,
                term.feature,
                term.code or "",
                term.fill_value,
                term.center,
                term.spread,
                coef,
                digest,
            )
            for term, coef in zip(model.design.terms, model.coefs, strict=True)
        ],
    }

    def write_rows(table: str) -> None:
        df = create_local_dataframe(spark, rows_by_table[table], _SCHEMAS[table])
        create_overwrite_writer(df.coalesce(1)).parquet(table_path(folder, table))

    run_concurrently(
        spark, lambda: write_rows("risk_models"), lambda: write_rows("model_terms")
    )


def release_model(model: RiskModel, metrics: DataFrame, folder: str) -> None:
    """Publish `model` as a new champion version in `folder`, along with its coefficients and `metrics`.

    The metrics are written last and act as the commit marker, so readers see the previous version until then.
    """
    spark = metrics.sparkSession
    releases_path = join_path(folder, _RELEASES)
    next_version = (
        max(
            (int(name) for name in list_names(spark, releases_path) if name.isdigit()),
            default=0,
        )
        + 1
    )
    version_path = join_path(releases_path, f"{next_version:010d}")
    save_model(spark, model, version_path)
    write_coefficients(spark, model, join_path(version_path, "coefficients.csv"))
    create_overwrite_writer(metrics.coalesce(1)).parquet(
        join_path(version_path, _RELEASE_METRICS)
    )


def load_model(
    spark: SparkSession,
    folder: str,
    name: str = CHAMPION,
    spec: FeatureSpec = LOAN_FEATURES,
) -> RiskModel:
    """Load a model by name. Raise `MissingModelError` if it is missing or partially written."""
    models = load_models(spark, folder, spec, only=name)
    if name not in models:
        raise MissingModelError(f"no model {name!r} in {folder}")
    return models[name]


def load_models(
    spark: SparkSession,
    folder: str,
    spec: FeatureSpec = LOAN_FEATURES,
    only: str | None = None,
) -> dict[str, RiskModel]:
    """Load the models in `folder`, keyed by name, using the latest complete release if there is one."""
    folder = (
        find_latest_complete_version(
            spark, join_path(folder, _RELEASES), _RELEASE_METRICS
        )
        or folder
    )

    def collect_rows(table: str) -> list[Row]:
        path = table_path(folder, table)
        if not exists(spark, path):
            raise MissingModelError(f"no saved model: {path} is missing")
        df = spark.read.schema(_SCHEMAS[table]).parquet(path)
        filtered = df if only is None else df.filter(f"model_name = {literal(only)}")
        return collect_bounded(filtered, MAX_TERMS, f"rows in {path}")

    headers, terms = run_concurrently(
        spark, lambda: collect_rows("risk_models"), lambda: collect_rows("model_terms")
    )
    terms_by_model = defaultdict(list)
    for term in terms:
        terms_by_model[term.model_name, term.digest].append(term)
    return {
        header.model_name: _build_model(
            header, terms_by_model[header.model_name, header.digest], spec
        )
        for header in sorted(headers)
    }


def _build_model(header: Row, rows: list[Row], spec: FeatureSpec) -> RiskModel:
    mismatched_features = set(spec.features) ^ {row.feature for row in rows}
    if mismatched_features:
        raise MissingModelError(
            f"the saved terms of model {header.model_name!r} do not fit {sorted(mismatched_features)}"
        )
    feature_order = (*spec.numeric, *spec.categorical)
    rows = sorted(rows, key=lambda row: (feature_order.index(row.feature), row.code))
    terms = tuple(
        Term(
            row.feature,
            None if row.feature in spec.numeric else row.code,
            row.fill_value,
            row.center,
            row.spread,
        )
        for row in rows
    )
    coefs = tuple(row.coef for row in rows)
    return RiskModel(
        Design(spec, terms),
        coefs,
        header.intercept,
        Penalty(header.c_value, header.l1_ratio),
    )
