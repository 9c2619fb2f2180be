"""Command-line interface to train, evaluate or score from input paths, or run any job on a data directory."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from remitwatch.catalog import JOBS
from remitwatch.errors import DataError, MissingInputError
from remitwatch.models.registry import DEFAULT_MODEL_NAME, SavedModel
from remitwatch.settings import (
    FORMATS,
    NULL_MARKERS,
    RECALL_FLOOR,
    ReadSettings,
    SplitSettings,
    TrainingSettings,
    TreeSettings,
)
from remitwatch.sources.logs import LogPaths
from remitwatch.storage import require_safe_overwrite, store_with_count
from remitwatch.workflows.inference import INFERENCE_STAGES, Inference
from remitwatch.workflows.stages import Retries
from remitwatch.workflows.training import TRAINING_STAGES, Training, evaluate_model

DEFAULT_MODE = "evaluate"


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--transfers",
        required=True,
        help="the labelled transfer log, Parquet or headed CSV",
    )
    parser.add_argument(
        "--payments", required=True, help="the payment log, Parquet or headed CSV"
    )
    parser.add_argument("--model-dir", required=True, help="the folder of saved models")
    parser.add_argument("--model-name", default=DEFAULT_MODEL_NAME)
    parser.add_argument(
        "--work-dir", required=True, help="where stage tables and the quarantine go"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on any unclean row instead of setting it aside",
    )
    parser.add_argument(
        "--text-ids",
        action="store_true",
        help="account and merchant ids are text, not integers",
    )
    parser.add_argument(
        "--missing-words",
        nargs="*",
        default=NULL_MARKERS,
        help="CSV cells that mean no value",
    )
    parser.add_argument(
        "--time-pattern", help="Spark datetime pattern of CSV times that are not ISO"
    )
    parser.add_argument(
        "--format",
        choices=FORMATS,
        help="of all inputs (default: told from their first bytes)",
    )
    parser.add_argument(
        "--multi-line",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="quoted CSV cells may span lines",
    )


def _add_holdout_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--report",
        help="the JSON test report (default: metrics.json in the work folder)",
    )
    parser.add_argument("--train-share", type=float, default=SplitSettings.train_share)


def _add_stage_args(parser: argparse.ArgumentParser, stages: Sequence[str]) -> None:
    stage_group = parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stage",
        choices=stages,
        help="run only this stage, from what the earlier ones stored",
    )
    stage_group.add_argument("--until", choices=stages, help="stop after this stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that are already finished",
    )
    parser.add_argument(
        "--retries",
        type=int,
        default=Retries.count,
        help="further tries of a failed stage",
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=Retries.delay_seconds,
        help="seconds between tries",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="remitwatch", description="Fraud scoring of money transfers on Spark."
    )
    subparsers = parser.add_subparsers(title="modes", required=True)

    evaluate = subparsers.add_parser(
        "evaluate", help="measure the saved model on the test period (the default mode)"
    )
    evaluate.set_defaults(run=_run_evaluation)
    _add_input_args(evaluate)
    _add_holdout_args(evaluate)

    train = subparsers.add_parser(
        "train", help="fit a model, tune its threshold and report on the test period"
    )
    train.set_defaults(run=_run_training)
    _add_input_args(train)
    _add_holdout_args(train)
    _add_stage_args(train, TRAINING_STAGES)
    train.add_argument("--warmup-share", type=float, default=SplitSettings.warmup_share)
    train.add_argument("--recall-floor", type=float, default=RECALL_FLOOR)
    train.add_argument("--trees", type=int, default=TreeSettings.tree_count)
    train.add_argument("--depth", type=int, default=TreeSettings.depth)
    train.add_argument(
        "--learning-rate", type=float, default=TreeSettings.learning_rate
    )
    train.add_argument("--seed", type=int, default=TreeSettings.seed)
    train.add_argument(
        "--leaf-rows",
        type=int,
        default=TreeSettings.least_leaf_rows,
        help="least fit rows per leaf",
    )
    train.add_argument(
        "--extra-inputs",
        nargs="+",
        default=(),
        help="further numeric transfer columns to learn from",
    )

    score = subparsers.add_parser(
        "score", help="score a batch of new transfers and export the predictions"
    )
    score.set_defaults(run=_run_scoring)
    _add_input_args(score)
    _add_stage_args(score, INFERENCE_STAGES)
    score.add_argument(
        "--batch", required=True, help="the new transfers, Parquet or headed CSV"
    )
    score.add_argument(
        "--output",
        required=True,
        help="the folder of CSV predictions: new, or an earlier output",
    )
    score.add_argument(
        "--per-file",
        action="store_true",
        help="export each CSV file of the batch to its own folder",
    )

    job = subparsers.add_parser(
        "job",
        help="run one job over a data folder",
        epilog=f"jobs: {', '.join(sorted(JOBS))}",
    )
    job.set_defaults(run=_run_job)
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument("--data-dir", required=True, help="the folder of Parquet tables")
    job.add_argument(
        "--output",
        required=True,
        help="the Parquet table of the result: new, or an earlier output",
    )
    job.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a job option",
    )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse ``KEY=VALUE``, decoding the value as JSON and falling back to the raw string."""
    key, _, value = text.partition("=")
    try:
        return key, json.loads(value)
    except json.JSONDecodeError:
        return key, value


def _override_default(default: Any, override: Any) -> Any:
    """Return ``override``, or for a dataclass default, a copy with the fields in ``override`` replaced recursively."""
    if not is_dataclass(default):
        return override
    return replace(
        default,
        **{
            name: _override_default(getattr(default, name), val)
            for name, val in override.items()
        },
    )


def _build_log_paths(options: argparse.Namespace) -> LogPaths:
    read_settings = ReadSettings(
        strict=options.strict,
        text_ids=options.text_ids,
        missing_words=tuple(options.missing_words),
        time_pattern=options.time_pattern,
        multi_line=options.multi_line,
        format=options.format,
    )
    return LogPaths(options.transfers, options.payments, read_settings)


def _model(spark: SparkSession, options: argparse.Namespace) -> SavedModel:
    return SavedModel(spark, options.model_dir, options.model_name)


def _run_stages(workflow: Training | Inference, options: argparse.Namespace) -> dict:
    stages = workflow.stages(Retries(options.retries, options.retry_delay))
    if options.stage:
        return {options.stage: stages.run_one(options.stage)}
    return stages.run(resume=options.resume, until=options.until)


def _run_evaluation(spark: SparkSession, options: argparse.Namespace) -> dict:
    split = SplitSettings(options.train_share)
    return evaluate_model(
        spark,
        _build_log_paths(options),
        _model(spark, options),
        options.work_dir,
        split,
        options.report,
    )


def _run_training(spark: SparkSession, options: argparse.Namespace) -> dict:
    settings = TrainingSettings(
        SplitSettings(options.train_share, options.warmup_share),
        TreeSettings(
            options.trees,
            options.depth,
            options.learning_rate,
            options.seed,
            options.leaf_rows,
        ),
        options.recall_floor,
        tuple(options.extra_inputs),
    )
    training = Training(
        spark,
        _build_log_paths(options),
        _model(spark, options),
        options.work_dir,
        settings,
        options.report,
    )
    return _run_stages(training, options)


def _run_scoring(spark: SparkSession, options: argparse.Namespace) -> dict:
    log_paths = _build_log_paths(options)
    model = _model(spark, options)
    inference = Inference(
        spark,
        options.batch,
        log_paths,
        model,
        options.work_dir,
        options.output,
        options.per_file,
    )
    return _run_stages(inference, options)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> dict:
    job = JOBS[options.name]
    defaults = job.__kwdefaults__ or {}
    if unknown_keys := [key for key, _ in options.set if key not in defaults]:
        raise SystemExit(
            f"remitwatch: {options.name} has the options {list(defaults)}, not {unknown_keys}"
        )
    job_kwargs = {
        key: _override_default(defaults[key], value) for key, value in options.set
    }
    require_safe_overwrite(spark, options.output)
    _, row_count = store_with_count(
        job(spark, options.data_dir, **job_kwargs), options.output
    )
    return {"output": options.output, "rows": row_count}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected mode and print its result as JSON. Exit with a one-line message on invalid or missing input."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or (argv[0].startswith("--") and argv[0] != "--help"):
        argv.insert(0, DEFAULT_MODE)
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("remitwatch").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("remitwatch")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        print(json.dumps(options.run(spark, options), indent=2))
    except (DataError, MissingInputError) as error:
        raise SystemExit(f"remitwatch: {error}") from error
