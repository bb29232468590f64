"""Command-line interface. Run ``python -m wordahead --help`` for usage."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wordahead import plans
from wordahead.config import RunConfig
from wordahead.models.recipes import (
    TextSource,
    pretrain_on_text,
    train_on_store,
    train_on_text,
)
from wordahead.operators.corpus import Corpora, folder_manifest
from wordahead.operators.examples import ExampleBuilder, example_count
from wordahead.plans.tables import Tables
from wordahead.runtime import checkpoint, new_scratch_dir
from wordahead.sources.example_store import ShardStore
from wordahead.sources.path_patterns import PathPatterns
from wordahead.sources.task_files import split_uri
from wordahead.sources.text_files import FileListSource, TextFolder
from wordahead.streaming.corpus import create_example_sink, read_file_stream

Job = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with an error message on missing input or invalid config."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args)
    except (FileNotFoundError, LookupError, ValueError) as error:
        raise SystemExit(f"wordahead: {error}") from error


def get_jobs() -> dict[str, Job]:
    """Return the built-in jobs in the ``plans`` package, keyed by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "tables_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def _pretrain(args: argparse.Namespace) -> None:
    """learn token vectors from text, and save them as a folder of pretrained tables"""
    config = _load_config(args)
    spark = _get_spark_session()
    source = _text(spark, args)
    tokenizer = Tables(spark, args.vocabulary).tokenizer
    window_size = config.window_size
    pretraining_config = config.pretraining
    if not pretrain_on_text(
        source, args.output, tokenizer, window_size, pretraining_config
    ):
        raise ValueError(f"{args.input} holds no line that is long enough to train on")


def _train(args: argparse.Namespace) -> None:
    """train a new next-vector model on text"""
    config = _load_config(args)
    spark = _get_spark_session()
    source = _text(spark, args)
    tables = Tables(spark, args.pretrained)
    if not train_on_text(source, args.output, tables.tokenizer, tables.vectors, config):
        raise ValueError(f"{args.input} holds no line that is long enough to train on")


def _materialize(args: argparse.Namespace) -> None:
    """store the examples of a dataset as numbered shards, beside those of other datasets"""
    config = _load_config(args)
    spark = _get_spark_session()
    source = TextFolder(spark, args.input)
    file_uris = args.files and [
        name if split_uri(name)[2].startswith("/") else f"{source.root}/{name}"
        for name in args.files
    ]
    corpora = Corpora(
        checkpoint(folder_manifest(args.dataset, source, file_uris)),
        FileListSource(spark) if file_uris else source,
        partial(example_count, window_size=config.window_size),
    )
    corpora.report(new_scratch_dir(spark, "corpus-report"))
    store = ShardStore(spark, args.output)
    store.write_corpora(
        corpora, _create_example_builder(spark, args, config), config.num_shards
    )
    for uri in store.superseded():
        print(f"no longer needed: {uri}")


def _train_stored(args: argparse.Namespace) -> None:
    """train a new next-vector model on stored examples"""
    config = _load_config(args)
    if not train_on_store(
        ShardStore(_get_spark_session(), args.input), args.output, config
    ):
        raise ValueError(f"{args.input} holds no examples")


def _watch(args: argparse.Namespace) -> None:
    """store the examples of the files that have arrived in a folder since the last run"""
    config = _load_config(args)
    spark = _get_spark_session()
    source = TextFolder(spark, args.input)
    builder = _create_example_builder(spark, args, config)
    sink = create_example_sink(source, builder, args.output)
    if args.every:
        sink.start(
            read_file_stream(source), processingTime=args.every
        ).awaitTermination()
    else:
        sink.catch_up(read_file_stream(source))


def _run(args: argparse.Namespace) -> None:
    """run a ready-made job on a folder of tables and write its result as Parquet"""
    if args.job not in get_jobs():
        raise LookupError(
            f"there is no job named {args.job}; the command 'jobs' lists them"
        )
    job = get_jobs()[args.job]
    job_kwargs = {"output": args.save_to} if args.save_to else {}
    if job_kwargs and "output" not in job.__annotations__:
        raise ValueError(f"the job {args.job} has nothing to save")
    job(_get_spark_session(), args.input, **job_kwargs).write.parquet(args.output)


def _jobs(args: argparse.Namespace) -> None:
    """list the ready-made jobs"""
    for name, job in sorted(get_jobs().items()):
        print(f"{name:28} {job.__doc__.splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("wordahead").getOrCreate()


def _load_config(args: argparse.Namespace) -> RunConfig:
    return (
        RunConfig.from_toml(args.settings.read_text()) if args.settings else RunConfig()
    )


def _text(spark: SparkSession, args: argparse.Namespace) -> TextSource:
    if args.patterns is None:
        return TextFolder(spark, args.input)
    return PathPatterns(spark, [args.input, *args.patterns])


def _create_example_builder(
    spark: SparkSession, args: argparse.Namespace, config: RunConfig
) -> ExampleBuilder:
    tables = Tables(spark, args.pretrained)
    return ExampleBuilder(tables.tokenizer, tables.vectors, config.window_size)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordahead")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in (
        _pretrain,
        _train,
        _materialize,
        _train_stored,
        _watch,
        _run,
        _jobs,
    ):
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if handler is _run:
            subparser.add_argument("job")
            subparser.add_argument(
                "--save-to", help="the folder for the job's model or examples"
            )
        if handler is not _jobs:
            subparser.add_argument(
                "input", help="the folder to read, local or on the cluster"
            )
            subparser.add_argument(
                "output", help="the folder to write, local or on the cluster"
            )
        if handler not in (_run, _jobs):
            subparser.add_argument(
                "--settings", type=Path, help="a TOML file of settings"
            )
        if handler in (_train, _materialize, _watch):
            subparser.add_argument(
                "--pretrained",
                required=True,
                help="the folder that holds bpe_ranks.parquet and token_vectors.parquet",
            )
        if handler is _pretrain:
            subparser.add_argument(
                "--vocabulary",
                required=True,
                help="the folder that holds bpe_ranks.parquet",
            )
        if handler in (_pretrain, _train):
            subparser.add_argument(
                "--patterns",
                nargs="*",
                help="take the input, and any given here, as wildcard patterns, and unpack files",
            )
        if handler is _materialize:
            subparser.add_argument(
                "--dataset", default="corpus", help="the corpus's name"
            )
            subparser.add_argument(
                "--files",
                nargs="+",
                help="read only these, in this order: names in the input folder, or full addresses",
            )
        if handler is _watch:
            subparser.add_argument(
                "--every", help="keep watching at this interval, e.g. '1 minute'"
            )
    return parser
