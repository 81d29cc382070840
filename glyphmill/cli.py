"""Train, run and evaluate image classifiers on Spark tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from glyphmill.jobs.evaluation import (
    evaluate_predictions,
    predict_and_test,
    train_and_test,
)
from glyphmill.jobs.incremental import DailyScoring
from glyphmill.jobs.ingestion import ImageTable, add_image_keys, ingest_images
from glyphmill.jobs.scoring import score_examples
from glyphmill.jobs.training import train_classifier
from glyphmill.operators.evaluation import accuracy
from glyphmill.operators.ingest import filter_labelled_examples
from glyphmill.operators.scoring import decode_class
from glyphmill.plans import (
    evaluation,
    layers,
    models,
    preparation,
    records,
    scoring,
    streams,
    training,
)
from glyphmill.sources import schemas
from glyphmill.sources.folders import CHECKPOINT_DIR_KEY
from glyphmill.sources.images import read_examples
from glyphmill.sources.models import load_model
from glyphmill.sources.tables import read_table, spread
from glyphmill.streaming import Pace
from glyphmill.training import Recipe
from glyphmill.training.schedules import BATCH_SIZE

log = logging.getLogger(__name__)


def _parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


QUERIES = {
    name: query
    for module in (
        preparation,
        models,
        layers,
        scoring,
        evaluation,
        records,
        training,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    name.removeprefix("stream_"): query
    for name, query in QUERIES.items()
    if name.startswith("stream_")
}

OPTIONS = {
    "--scans": {"required": True, "help": "delivered scans (Parquet)"},
    "--labels": {"required": True, "help": "labels and corrections (Parquet)"},
    "--images": {"required": True, "help": "an image table (Parquet)"},
    "--predictions": {
        "required": True,
        "help": "stored predictions of scoring runs (Parquet)",
    },
    "--runs": {"help": "the list of scoring runs, to add their model tags"},
    "--output": {
        "required": True,
        "help": "the folder in which the job stores its tables",
    },
    "--model": {
        "required": True,
        "help": "a saved model, or a registry folder if --model-name is given",
    },
    "--model-name": {"help": "the model to take from the registry"},
    "--start-from": {
        "help": "go on from this saved model or registry folder instead of random weights"
    },
    "--state": {
        "help": "keep the training state here, and resume from it after a stop"
    },
    "--epochs": {"type": int, "default": Recipe.epochs},
    "--workers": {"type": int, "help": "default: one for every core, and at least two"},
    "--seed": {"type": int, "default": 0},
    "--batch-size": {"type": int, "default": BATCH_SIZE},
    "--sync-every": {
        "type": int,
        "help": "batches between exchanges; 1 shares every batch among the workers",
    },
    "--precision": {"choices": ["float32", "float64"], "default": Recipe.precision},
    "--temperature": {
        "type": float,
        "default": Recipe.temperature,
        "help": "divide the logits by this in the loss; 255 helps when many labels are wrong",
    },
    "--before": {
        "type": date.fromisoformat,
        "help": "the first UTC day on which scans may still arrive; default: the newest day that has any",
    },
    "--closed": {
        "action": "store_true",
        "help": "no more scans will arrive, so complete the newest day too",
    },
    "--table": {"required": True, "help": "the image table to merge into"},
    "--quarantine": {
        "required": True,
        "help": "folder for the delivery's rejected images",
    },
    "--create-from": {
        "help": "an image table to start from if --table does not exist yet"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "stream": {
        "choices": sorted(STREAMS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--every": {
        "help": "keep running and look for new files this often, e.g. '1 minute'; default: stop when done"
    },
    "--files-per-batch": {"type": int, "default": Pace.files_per_batch},
    "--data": {"required": True, "help": "a folder with the standard tables"},
    "--set": {
        "type": _parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "one of the query's own parameters, e.g. model=digits_next or epochs=3",
    },
    "--work": {
        "help": "folder for what the query stores on its way; default: a new one in the checkpoint folder"
    },
    "--save": {
        "help": "write the result to this new folder as Parquet instead of printing its first rows"
    },
}
MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options.split()
        return handler

    return register


@_register_command("ingest", "--scans --labels --output")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a delivery into an image table and a quarantine table under OUTPUT/delivery."""
    delivery = ingest_images(spark, args.scans, args.labels, f"{args.output}/delivery")
    log.info("the image table is %s", delivery.images_path)
    return delivery.quarantined().groupBy("reason").count()


@_register_command("merge", "--scans --labels --table --create-from --quarantine")
def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a delivery into an image table."""
    images = ImageTable(spark, args.table)
    if args.create_from and not images.exists():
        images.create(read_examples(spark, args.create_from))
    images.merge(args.scans, args.labels, args.quarantine)
    return images.read().groupBy("outcome").count()


@_register_command("add-keys", "--images --output")
def _add_keys(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add keys to a legacy image table and write it to OUTPUT/keyed_images."""
    return (
        add_image_keys(spark, args.images, f"{args.output}/keyed_images")
        .groupBy("label")
        .count()
    )


@_register_command(
    "train",
    "--scans --labels --output --epochs --workers --seed --batch-size --sync-every --precision --temperature "
    "--start-from --model-name --state",
)
def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the classifier on a delivery and save it."""
    initial_model = (
        load_model(spark, args.start_from, args.model_name) if args.start_from else None
    )
    names = (
        "epochs",
        "workers",
        "seed",
        "batch_size",
        "sync_every",
        "precision",
        "temperature",
    )
    settings = {name: getattr(args, name) for name in names}
    train_classifier(
        spark,
        args.scans,
        args.labels,
        args.output,
        start=initial_model,
        state_path=args.state,
        **settings,
    )
    return spark.read.parquet(f"{args.output}/history").orderBy("epoch")


@_register_command("test", "--scans --labels --model --model-name --output")
def _test(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a delivery's held-out images, score them with a saved model and report its accuracy."""
    return predict_and_test(
        spark, args.scans, args.labels, args.model, args.output, args.model_name
    )


@_register_command(
    "train-and-test", "--scans --labels --output --epochs --workers --seed"
)
def _train_and_test(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run train and then test."""
    return accuracy(
        train_and_test(
            spark,
            args.scans,
            args.labels,
            args.output,
            args.epochs,
            args.workers,
            args.seed,
        )
    )


@_register_command("score", "--images --model --model-name --output")
def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score every row of an image table into OUTPUT/predictions, and report the accuracy on the labelled rows."""
    network = load_model(spark, args.model, args.model_name)
    predictions = score_examples(
        spark, args.images, network, f"{args.output}/predictions"
    )
    return accuracy(decode_class(filter_labelled_examples(predictions)))


@_register_command(
    "score-days", "--scans --model --model-name --output --before --closed"
)
def _score_days(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally score the scans for each closed day, skipping days completed by earlier runs."""
    scans = spread(read_table(spark, args.scans, schemas.RAW_IMAGES))
    job = DailyScoring(
        scans, load_model(spark, args.model, args.model_name), args.output
    )
    job.run(args.before, closed=args.closed)
    return job.completed_days().groupBy("run_no").count()


@_register_command("evaluate", "--predictions --labels --runs")
def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report each scoring run's accuracy from its stored predictions."""
    return evaluate_predictions(spark, args.predictions, args.labels, args.runs)


@_register_command("stream", "stream --data --output --every --files-per-batch --set")
def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on a data directory, resuming from its last checkpoint."""
    return STREAMS[args.stream](
        spark,
        args.data,
        args.output,
        Pace(args.files_per_batch, args.every),
        **dict(args.set),
    )


@_register_command("query", "name --data --work --save --set")
def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query on a data directory."""
    query = QUERIES[args.name]
    parameters = dict(args.set)
    if "output" in inspect.signature(query).parameters:
        parameters["output"] = args.work
    result = query(spark, args.data, **parameters)
    return result.write.parquet(args.save) if args.save else result


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="glyphmill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: the one that Spark is configured with"
    )
    parser.add_argument(
        "--checkpoint-dir",
        help="a folder that all executors share; default: spark.checkpoint.dir",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def _build_spark_session(args: argparse.Namespace) -> SparkSession:
    """Build a session from the CLI options, falling back to ``spark-submit`` or ``spark-defaults.conf`` settings."""
    overrides = {
        "spark.master": args.master,
        CHECKPOINT_DIR_KEY: args.checkpoint_dir,
        "spark.ui.enabled": "false",
    }
    settings = {name: value for name, value in overrides.items() if value}
    return (
        SparkSession.builder.appName(f"glyphmill {args.command}")
        .config(map=settings)
        .getOrCreate()
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("glyphmill").setLevel(logging.INFO)
    with _build_spark_session(args) as spark:
        result = args.run(spark, args)
        if result is not None:
            result.show(MAX_DISPLAY_ROWS)
