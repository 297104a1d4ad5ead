"""Run a batch job, a stream or a named query."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from types import ModuleType
from typing import Any

from pyspark.sql import SparkSession

from hopgraph.jobs import graph, learning, store_runs, store_updates
from hopgraph.plans import (
    durability,
    entries,
    estimates,
    files,
    overlay,
    replicas,
    streams,
    structure,
    walks,
)
from hopgraph.session import get_session
from hopgraph.sources.folders import Folder
from hopgraph.sources.tables import SCHEMAS, find_missing_columns, read_table
from hopgraph.streaming.graph import FourHopStream, TimedWalkStream, VertexCountStream
from hopgraph.streaming.monitors import (
    LossAlertStream,
    NodeRegistryStream,
    ReadHitRateStream,
)
from hopgraph.streaming.writes import QuotaUpsertStream, ReplicatedStoreStream


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _get_public_functions(graph, store_runs, store_updates, learning)
QUERIES = _get_public_functions(
    files, structure, walks, overlay, entries, replicas, durability, streams, estimates
)
STREAMS = {
    "four_hop": FourHopStream,
    "timed_walks": TimedWalkStream,
    "vertex_count": VertexCountStream,
    "node_registry": NodeRegistryStream,
    "quota_upsert": QuotaUpsertStream,
    "replicated_store": ReplicatedStoreStream,
    "read_hit_rate": ReadHitRateStream,
    "loss_alerts": LossAlertStream,
}

# Maps each DataFrame parameter of a job or stream to the schema used to read its Parquet table.
TABLE_PARAMETERS = {
    "edges": "graph_edges",
    "arrivals": "edge_arrivals",
    "pairs": "cell_probes",
    "nodes": "overlay_nodes",
    "updates": "node_updates",
    "losses": "node_losses",
    "holdings": "holdings",
    "requests": "requests",
    "removals": "key_removals",
}
FILE_PARAMETERS = {
    "edge_files": "headerless CSV files of src,dst",
    "overlay_files": "text files of id capacity neighbour ...",
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hopgraph", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)

    job_parser = subparsers.add_parser(
        "job", help="run a batch job from input paths to an output folder"
    )
    _add_subcommands(job_parser, JOBS)

    stream_parser = subparsers.add_parser(
        "stream", help="process the files that arrive in a folder"
    )
    for command in _add_subcommands(stream_parser, STREAMS):
        command.add_argument(
            "--inbox", required=True, help="folder that Parquet files arrive in"
        )
        command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--follow",
            action="store_true",
            help="keep waiting for files instead of stopping",
        )
        command.add_argument(
            "--result",
            help="new Parquet folder for a copy of the result once the stream stops",
        )

    query_parser = subparsers.add_parser(
        "query",
        help="run a named query on a folder of tables, and write or show its result",
    )
    for command in _add_subcommands(query_parser, QUERIES):
        command.add_argument(
            "--result",
            help="new Parquet folder for the result; without it, the first rows are shown",
        )
    return parser


def _add_subcommands(
    parser: argparse.ArgumentParser, targets: dict[str, Callable]
) -> list[argparse.ArgumentParser]:
    """Add a subcommand for each target, with one option per parameter, and return the subcommand parsers."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, target in targets.items():
        description = inspect.getdoc(target)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(target=target)
        for parameter in inspect.signature(target).parameters.values():
            if parameter.name != "spark":
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
    return list(subparsers.choices.values())


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.name in TABLE_PARAMETERS:
        return {
            "required": True,
            "help": f"Parquet table of {SCHEMAS[TABLE_PARAMETERS[parameter.name]]}",
        }
    if parameter.annotation == "bool":
        return {"action": "store_true"}
    converter = {"int": int, "datetime": instant, "timedelta": seconds}.get(
        parameter.annotation, str
    )
    if parameter.default is parameter.empty:
        return {
            "type": converter,
            "required": True,
            "help": FILE_PARAMETERS.get(parameter.name),
        }
    return {
        "type": converter,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def _invoke_target(
    spark: SparkSession, target: Callable, options: dict[str, Any]
) -> Any:
    kwargs = {
        name: spark if name == "spark" else options[name]
        for name in inspect.signature(target).parameters
    }
    for name in kwargs.keys() & {*TABLE_PARAMETERS, *FILE_PARAMETERS}:
        if Folder(spark, options["output"]).contains(options[name]):
            raise SystemExit(
                f"{options[name]} lies in the output folder, where it could be overwritten"
            )
        if name in TABLE_PARAMETERS:
            if missing := find_missing_columns(
                spark, options[name], TABLE_PARAMETERS[name]
            ):
                raise SystemExit(
                    f"--{name}: {options[name]} lacks the columns {', '.join(missing)}"
                )
            kwargs[name] = read_table(spark, options[name], TABLE_PARAMETERS[name])
    return target(**kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    stream_or_df = _invoke_target(spark, options.target, vars(options))
    if options.kind == "stream" and options.follow:
        stream_or_df.start(options.inbox, options.files_per_batch).awaitTermination()
    elif options.kind == "stream":
        stream_or_df.catch_up(options.inbox, options.files_per_batch)
        if options.result:
            stream_or_df.result().write.parquet(options.result)
    elif options.kind == "query" and options.result:
        stream_or_df.write.parquet(options.result)
    elif options.kind == "query":
        stream_or_df.show(truncate=60)
