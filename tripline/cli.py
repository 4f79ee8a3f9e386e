"""CLI: `python -m tripline JOB DATA_DIR [--output DIR] [--set NAME=VALUE ...]`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tripline import streaming
from tripline.plans import botnet, fraud, honeypot, sensors
from tripline.plans.botnet.screening import fit_botnet_models, screen_flows
from tripline.plans.fraud.scoring import fit_fraud_model, score_payment_exports
from tripline.session import build_session
from tripline.sources.store import Store

Jobs = dict[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (fraud, sensors, botnet, honeypot, streaming)
    for name in package.__all__
}

# Training and scoring steps that can be run separately. Each requires a `model_dir`.
MODEL_STEPS: Jobs = {
    step.__name__: step
    for step in (
        fit_fraud_model,
        score_payment_exports,
        fit_botnet_models,
        screen_flows,
    )
}


def _parameter(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    summaries = {name: job.__doc__.splitlines()[0] for name, job in jobs.items()}
    jobs_help = "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )
    parser = argparse.ArgumentParser(
        prog="tripline",
        description="Run one job and show the first rows of its result.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--output", metavar="DIR", help="keep the job's tables and result here"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS | MODEL_STEPS) -> None:
    """Parse the command-line arguments and run the selected job from `jobs`."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, params = jobs[args.job], dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(set(params) - set(accepted_params)):
        parser.error(
            f"{args.job} takes {accepted_params or 'no parameters'}, not {unknown_params}"
        )
    if "model_dir" in accepted_params and "model_dir" not in params:
        parser.error(f"{args.job} needs --set model_dir=DIR")
    if "output_dir" in accepted_params:
        params.setdefault("output_dir", args.output)

    spark = build_session(args.master)
    result = job(spark, args.data_dir, **params)
    if args.output:
        result = Store(spark, args.output).save(f"results/{args.job}", result)
    result.show(truncate=40)
