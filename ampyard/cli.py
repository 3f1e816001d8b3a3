"""Command-line interface: ``python -m ampyard JOB --input DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from ampyard import catalog
from ampyard.operators.control.state import Strategy
from ampyard.session import session_builder
from ampyard.sources.kafka import Kafka
from ampyard.sources.storage import scratch_space
from ampyard.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

_TICK_OPTION_HELP = {
    "quiet_ticks": "the ticks to run beyond a fleet's last message",
    "ticks": "the ticks to simulate",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write or show its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ampyard").setLevel(logging.INFO)

    job = catalog.discover_jobs()[args.job]
    spark = session_builder(f"ampyard {args.job}").getOrCreate()
    with scratch_space(spark):
        result_df = job(spark, args.input, **_build_job_kwargs(job, args))
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(truncate=40)


def _build_job_kwargs(job: catalog.Job, args: argparse.Namespace) -> dict[str, object]:
    params = inspect.signature(job).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in params}
    if "options" in params:
        connector_options = dict(option.split("=", 1) for option in args.kafka_option)
        kafka = (
            Kafka(args.kafka, connector_options, args.default_fleet_id)
            if args.kafka
            else None
        )
        kwargs["options"] = StreamOptions(
            files_per_batch=args.files_per_batch,
            interval=args.interval,
            input_complete=not args.still_growing,
            kafka=kafka,
            grace_ticks=args.grace_ticks,
            bytes_per_batch=args.bytes_per_batch,
            clock_start=args.clock_start,
            tick_seconds=args.tick_seconds,
        )
    if "strategy" in params:
        kwargs["strategy"] = Strategy(
            not args.cost_rule_only, args.seed, args.observe_booking
        )
    if "resets" in params and args.reset:
        kwargs["resets"] = {}
        for policy, timestamp in (reset.split("=", 1) for reset in args.reset):
            kwargs["resets"].setdefault(policy, []).append(
                datetime.fromisoformat(timestamp)
            )
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ampyard", description="Charging control and analytics for car fleets."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.discover_jobs().items():
        description = inspect.getdoc(job)
        params = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        add = subparser.add_argument
        add("--input", required=True, help="the folder that holds the tables")
        add(
            "--result",
            help="write the result to this new folder as Parquet, rather than show some rows",
        )
        if "output" in params:
            add("--output", help="the folder for the tables that the job writes")
        if "options" in params:
            _add_stream_arguments(subparser)
        if "strategy" in params:
            _add_strategy_arguments(subparser)
        if "all_or_nothing" in params:
            add(
                "--all-or-nothing",
                action="store_true",
                help="one infeasible car makes its fleet infeasible",
            )
        if "resets" in params:
            add(
                "--reset",
                action="append",
                metavar="POLICY=TIME",
                help="reset a policy's metrics at a time",
            )
        for option, help_text in _TICK_OPTION_HELP.items():
            if option in params:
                add(
                    f"--{option.replace('_', '-')}",
                    type=int,
                    default=params[option].default,
                    help=help_text,
                )
    return parser


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("streaming").add_argument
    add(
        "--checkpoint",
        help="the stream's checkpoint; by default inside the output folder",
    )
    add(
        "--files-per-batch",
        type=int,
        help="the most files of a log that one batch reads",
    )
    add(
        "--bytes-per-batch",
        type=int,
        default=DEFAULT_STREAM_OPTIONS.bytes_per_batch,
        help="likewise, by their size",
    )
    add("--interval", help='keep running, with a batch this often ("30 seconds")')
    add(
        "--clock-start",
        type=datetime.fromisoformat,
        help="start a running job's clock at this time in UTC",
    )
    add(
        "--tick-seconds",
        type=float,
        default=DEFAULT_STREAM_OPTIONS.tick_seconds,
        help="the length of its quarter hours",
    )
    add(
        "--still-growing",
        action="store_true",
        help="leave the last quarter hour for the next run",
    )
    add(
        "--grace-ticks",
        type=int,
        default=0,
        help="wait this many more quarter hours before running a tick",
    )
    add(
        "--kafka",
        metavar="SERVERS",
        help="read the logs from, and publish messages to, this Kafka cluster",
    )
    add(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the connector",
    )
    add(
        "--default-fleet-id",
        type=int,
        default=1,
        help="the fleet of Kafka records without a key",
    )


def _add_strategy_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("station choice").add_argument
    add("--seed", type=int, default=0, help="varies the learning cars' exploration")
    add(
        "--cost-rule-only",
        action="store_true",
        help="plan the learning cars by the cost rule too",
    )
    add(
        "--observe-booking",
        action="store_true",
        help="let a learner's next state show its own booking",
    )
