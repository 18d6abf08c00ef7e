"""Run a job from the command line. Each parameter of the job function is exposed as an option."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from heatwire.jobs import databases, exports, ingest, monitoring, stores, topics, words
from heatwire.session import build_session
from heatwire.sinks.files import BatchLog
from heatwire.sinks.jdbc import JdbcTable
from heatwire.sinks.stores import FolderStore, RedisStore, SearchStore, Store
from heatwire.sources.topics import FolderTopic, KafkaTopic, Topic
from heatwire.streaming.job import Job

JOBS: dict[str, Callable] = {
    name.replace("_", "-"): func
    for module in (ingest, monitoring, exports, topics, databases, stores, words)
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and func.__annotations__["return"] in ("Job", "None")
}


def topic_at(spark: SparkSession, location: str) -> Topic:
    """kafka://SERVERS/TOPIC, or a directory of records"""
    url = urlsplit(location)
    return (
        KafkaTopic(url.netloc, url.path[1:])
        if url.scheme == "kafka"
        else FolderTopic(location)
    )


def store_at(spark: SparkSession, location: str) -> Store:
    """a redis:// or http(s):// URL, or a directory for a file-backed store"""
    store_classes = {
        "redis": RedisStore,
        "rediss": RedisStore,
        "http": SearchStore,
        "https": SearchStore,
    }
    store_cls = store_classes.get(urlsplit(location).scheme)
    return store_cls(location) if store_cls else FolderStore(spark, location)


def table_at(spark: SparkSession, location: str) -> JdbcTable:
    """TABLE@JDBC_URL of an existing table"""
    table_name, _, url = location.partition("@")
    return JdbcTable.existing(spark, url, table_name)


def sink_at(spark: SparkSession, location: str):
    """an output directory with one Parquet subdirectory per micro-batch"""
    return BatchLog(spark, location).append


_CONNECTOR_FACTORIES = {
    "Topic": topic_at,
    "Store": store_at,
    "KeyedTable": table_at,
    "AppendTable": table_at,
    "Sink": sink_at,
}
_NUMERIC_TYPES = {"int": int, "float": float}
_RUN_MODES = {"stopped": Job.wait, "caught-up": Job.catch_up, "finished": Job.finish}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_func = JOBS[options.pop("job")]
    run_mode = options.pop("until", None)
    spark = SparkSession.getActiveSession() or build_session()
    for name, annotation in job_func.__annotations__.items():
        if annotation in _CONNECTOR_FACTORIES:
            options[name] = _CONNECTOR_FACTORIES[annotation](spark, options[name])
    if job := job_func(spark, **options):
        with job:
            _RUN_MODES[run_mode](job)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="heatwire", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job_func.__doc__.splitlines()[0], description=job_func.__doc__
        )
        _, *parameters = inspect.signature(job_func).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        if job_func.__annotations__["return"] == "Job":
            help_text = "run on (default); stop resumably after what has landed; or treat that as the whole input"
            subparser.add_argument(
                "--until", choices=_RUN_MODES, default="stopped", help=help_text
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    type_name = parameter.annotation
    if type_name == "bool":
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(
            flag,
            required=True,
            help=(
                _CONNECTOR_FACTORIES[type_name].__doc__
                if type_name in _CONNECTOR_FACTORIES
                else None
            ),
        )
    else:
        parser.add_argument(
            flag,
            type=_NUMERIC_TYPES.get(type_name, str),
            default=parameter.default,
            help="default: %(default)s",
        )
