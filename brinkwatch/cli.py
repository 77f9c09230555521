"""Command-line interface to run pipeline stages, run a single job, or list the available jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from brinkwatch import plans, streaming
from brinkwatch.session import build_session
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.stages import STAGES, STEPS, Run

# Option parsers by type annotation. Values of any other type are left as strings.
_PARSERS = {
    int: int,
    float: float,
    bool: lambda text: text.lower() in ("1", "true", "yes"),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple[str, ...] | None: lambda text: tuple(text.split(",")),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in the job packages whose first parameters are ``spark`` and ``data_dir``."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command and its options. Every ``Settings`` field is exposed as an option."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--data-dir", required=True, help="the landing folder")
    common_parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    for setting in fields(Settings):
        option = "--" + setting.name.replace("_", "-")
        if setting.type is bool:
            common_parser.add_argument(option, action="store_true")
        else:
            value_parser = _PARSERS.get(setting.type, str)
            common_parser.add_argument(
                option,
                type=value_parser,
                default=setting.default,
                help="default: %(default)s",
            )

    parser = argparse.ArgumentParser(
        prog="brinkwatch", description="Explainable distress scores for listed issuers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one stage or all"
    )
    run_parser.add_argument(
        "--out-dir", required=True, help="where the stages keep their tables"
    )
    run_parser.add_argument("--stage", choices=STAGES, default="all")
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the steps whose output is complete and current",
    )
    run_parser.add_argument("--stop-after", choices=STEPS)
    run_parser.add_argument(
        "--landed-model",
        help="score with this entry of the landed model table instead of training",
    )
    run_parser.add_argument(
        "--model-dir",
        help="store and load the trained model here instead of under the output folder",
    )

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run one job"
    )
    job_parser.add_argument("name", choices=jobs(), metavar="name")
    job_parser.add_argument(
        "--out-dir", help="where a job that stores tables keeps them"
    )
    job_parser.add_argument(
        "--every",
        help="keep a streaming job running at this interval, such as '1 minute'",
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of this job",
    )
    job_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser.parse_args(argv)


def _job_arguments(
    job: Callable[..., DataFrame], options: argparse.Namespace, settings: Settings
) -> dict:
    """Build the job's keyword arguments from the supplied options. Exit if the job does not accept one of them."""
    parameters = inspect.signature(job).parameters
    candidate_args = {
        "out_dir": options.out_dir,
        "every": options.every,
        "settings": settings,
    }
    common_args = {
        name: value
        for name, value in candidate_args.items()
        if value not in (None, DEFAULTS)
    }
    job_args = dict(assignment.partition("=")[::2] for assignment in options.set)
    if unsupported := (common_args | job_args).keys() - parameters.keys():
        raise SystemExit(f"{options.name} takes no {' or '.join(sorted(unsupported))}")
    return common_args | {
        name: _PARSERS.get(parameters[name].annotation, str)(text)
        for name, text in job_args.items()
    }


def execute(spark: SparkSession, options: argparse.Namespace) -> None:
    """Execute a ``run`` or ``job`` command."""
    settings = Settings(
        **{setting.name: getattr(options, setting.name) for setting in fields(Settings)}
    )
    if options.command == "run":
        run = Run(
            spark,
            options.data_dir,
            options.out_dir,
            settings,
            options.landed_model,
            options.model_dir,
        )
        executed_steps = run.execute(options.stage, options.resume, options.stop_after)
        print(
            f"Ran {', '.join(executed_steps) or 'nothing'}; the tables are under {run.stored.folder}"
        )
        return

    job = jobs()[options.name]
    result_df = job(spark, options.data_dir, **_job_arguments(job, options, settings))
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. This is the entry point for ``python -m brinkwatch``."""
    options = parse_arguments(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in sorted(jobs().items())
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("brinkwatch").setLevel(logging.INFO)
    with build_session(options.local_cores) as spark:
        execute(spark, options)
