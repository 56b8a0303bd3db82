"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from lendspark.errors import LendsparkError
from lendspark.plans.catalog import JOBS, Jobs
from lendspark.schema import SEGMENT_FEATURES
from lendspark.session import build_session
from lendspark.sources.files import join_path, write_table

# Help text for options shared by several jobs. Job-specific options are documented in the job's docstring.
_OPTION_HELP_TEXT = {
    "output_dir": "where to write; a new folder under spark.checkpoint.dir if not given",
    "model_dir": "a saved model to use instead of the data folder's",
    "form_dir": "a published application form to use instead of the portfolio's defaults and limits",
    "review_from": "the PD from which an application is no longer approved",
    "decline_from": "the PD from which an application is declined",
    "threshold": "the PD from which a default is predicted",
    "thresholds": "the PDs at which to count predicted and actual defaults",
    "top_n": "coefficients to keep per run",
    "c_value": "inverse strength of the penalty",
    "seed": "seed of the pseudo-random choices",
    "interval": "keep running and look for new files this often, such as '1 minute'",
    **dict.fromkeys(
        SEGMENT_FEATURES, "codes to keep; none leaves the feature unrestricted"
    ),
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, result_dir, n_preview_rows = (
        options.pop(name) for name in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lendspark").setLevel(
        logging.INFO if options.pop("verbose") else logging.WARNING
    )
    spark = build_session(f"lendspark {job_name}")
    try:
        result_df = jobs[job_name](spark, **options)
    except (LendsparkError, ValueError) as error:
        print(f"lendspark {job_name}: {error}", file=sys.stderr)
        return 1
    if result_dir:
        result_df = write_table(result_df, join_path(result_dir, job_name))
    result_df.show(n_preview_rows, truncate=40)
    return 0


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendspark", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="also store the result here, as a table named after the job",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="result rows to print (20)",
        )
        subparser.add_argument(
            "--verbose", action="store_true", help="report progress on standard error"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    match parameter.default:
        case bool():
            argument_kwargs = {"action": argparse.BooleanOptionalAction}
        case (float(), *_):
            argument_kwargs = {"nargs": "+", "type": float, "metavar": "PD"}
        case tuple():
            argument_kwargs = {"nargs": "*", "metavar": "CODE"}
        case None:
            argument_kwargs = {}
        case default:
            argument_kwargs = {"type": type(default)}
    flag = "--" + parameter.name.replace("_", "-")
    default_suffix = "" if parameter.default is None else " (default: %(default)s)"
    help_text = _OPTION_HELP_TEXT.get(parameter.name, "see above") + default_suffix
    parser.add_argument(
        flag, default=parameter.default, help=help_text, **argument_kwargs
    )
