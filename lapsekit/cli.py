"""Run the jobs from the command line, with ``python -m lapsekit`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lapsekit.catalog import discover_queries
from lapsekit.models.logistic import fit_count_model, rank_at_risk
from lapsekit.operators.features import FAMILIES, feature_matrix
from lapsekit.operators.labels import churn_labels
from lapsekit.operators.summary import as_summary
from lapsekit.plans.daily_close import close_days
from lapsekit.plans.erasure import erase_users
from lapsekit.plans.feature_build import (
    build_family,
    read_feature_events,
    resume_counts,
)
from lapsekit.plans.label_build import build_labels, merge_daily_labels, replace_days
from lapsekit.plans.lookup import labelled_events_on
from lapsekit.plans.migration import build_in_database, load_dumps
from lapsekit.plans.rebuild import describe_outputs, rebuild
from lapsekit.plans.refresh import refresh_all, update
from lapsekit.plans.warehouse import Warehouse
from lapsekit.session import build_session
from lapsekit.sinks.layout import DEFAULT_BUCKETS
from lapsekit.sinks.table import Table
from lapsekit.sources.action_tables import (
    read_activity,
    read_events,
    source_fingerprint,
)
from lapsekit.sources.database import Database
from lapsekit.sources.feed import read_feed, union_deliveries
from lapsekit.sources.streams import stream_events, stream_feed
from lapsekit.spec import WEB_PRODUCT, ChurnSpec
from lapsekit.streaming.activity import ActivityLog, DailyActiveUsers, FeatureState
from lapsekit.streaming.alerts import ChurnAlerts
from lapsekit.streaming.deliveries import (
    FeedRouting,
    HourlyActionCounts,
    LookbackCounts,
)
from lapsekit.streaming.scoring import LiveScores

PATH_ARGUMENT_HELP = {
    "sources": "folder with one <name>.parquet per source table",
    "target": "folder for the outputs",
}
EVENT_STREAMS = {
    "activity": ActivityLog,
    "daily-users": DailyActiveUsers,
    "feature-state": FeatureState,
    "alerts": ChurnAlerts,
}
FEED_STREAMS = {
    "routing": FeedRouting,
    "hourly-counts": HourlyActionCounts,
    "lookback-counts": LookbackCounts,
}


@dataclass(frozen=True)
class Commands:
    """The commands, each a method that the parser names and describes."""

    spark: SparkSession
    spec: ChurnSpec
    options: argparse.Namespace

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.target, self.options.user_buckets)

    def _events(self) -> DataFrame:
        return read_events(self.spark, self.options.sources, self.spec)

    def _feature_events(self) -> DataFrame:
        return read_feature_events(self.spark, self.options.sources, self.spec)

    def _activity(self) -> DataFrame:
        return read_activity(self.spark, self.options.sources, self.spec)

    def _feed(self) -> DataFrame:
        return read_feed(self.spark, self.options.sources)

    def _publish(self, name: str, rows: DataFrame) -> None:
        Table(self.spark, f"{self.options.target}/results/{name}").replace(rows)

    def rebuild(self) -> None:
        """Write the labels and every feature output, and list what was written."""
        rebuild(self._warehouse, self._events(), self.spec)
        for output in (
            describe_outputs(self._warehouse, self.spec).orderBy("output").collect()
        ):
            print(*output, sep="\t")

    def labels(self) -> None:
        """Write the calendar, activity, first times, active days, per-day labels and the label panel."""
        build_labels(self._warehouse, self._activity(), self.spec)

    def relabel(self) -> None:
        """Replace the per-day labels of the date range, and of no other day."""
        replace_days(
            self._warehouse.daily_labels,
            churn_labels(self._activity(), self.spec),
            self.spec,
        )

    def merge_labels(self) -> None:
        """Merge the per-day labels of the date range into the label panel."""
        merge_daily_labels(self._warehouse, self.spec)

    def features(self) -> None:
        """Write the outputs of one feature family at the stored label panel."""
        build_family(
            self._warehouse,
            as_summary(self._feature_events()),
            self.options.family,
            self.spec,
        )

    def resume(self) -> None:
        """Write whichever of the label panel and the count outputs are not finished yet."""
        events = self._feature_events()
        state = source_fingerprint(self.spark, self.options.sources, self.spec.actions)
        resume_counts(self._warehouse, events, self.spec, state)

    def matrix(self) -> None:
        """Write one wide training table with the labels and all features."""
        self._warehouse.feature_matrix.replace(
            feature_matrix(as_summary(self._events()), self.spec)
        )

    def index(self) -> None:
        """Copy the action tables into a layout for lookups by user and by time."""
        self._warehouse.events.replace(self._events())

    def lookup(self) -> None:
        """Store one day's indexed events, each with its user's label, as the result day_lookup."""
        self._publish(
            "day_lookup", labelled_events_on(self._warehouse, self.options.day)
        )

    def ingest(self) -> None:
        """Validate the feed, and store each new delivery as accepted or quarantined."""
        self._warehouse.history.ingest(self._feed(), self.spec)

    def refresh(self) -> None:
        """Bring the tables of the rebuild up to date with the ingested deliveries, and extend them to --end."""
        refresh_all(self._warehouse, self.spec)

    def update(self) -> None:
        """Ingest the feed and then refresh."""
        update(self._warehouse, self._feed(), self.spec)

    def compact(self) -> None:
        """Fold the rows that refreshes have upserted into their tables' partitions."""
        for table in self._warehouse.user_tables().values():
            if not table.is_compact():
                table.rewrite()

    def erase(self) -> None:
        """Remove the requested users from every table of the warehouse, and list what went."""
        requests = self.spark.read.parquet(self.options.requests)
        for output in erase_users(self._warehouse.user_tables(), requests).collect():
            print(*output, sep="\t")

    def close_days(self) -> None:
        """Ingest the feed, and close the labels of each day whose horizon has passed from what had arrived by then."""
        self.ingest()
        deliveries = self._warehouse.history.inbox.accepted.read()
        delivered_activity = deliveries.filter(
            deliveries["action"].isin(*self.spec.activity_actions)
        )
        activity = union_deliveries(self._activity(), delivered_activity)
        close_days(
            self._warehouse.closed_labels,
            activity,
            self.options.first_run,
            self.options.today,
            self.spec,
        )

    def load_dumps(self) -> None:
        """Load one folder of tab-separated dumps per action into typed action tables."""
        load_dumps(
            self.spark,
            self.options.sources,
            self.options.target,
            self.spec,
            self.options.id_type,
        )

    def database(self) -> None:
        """Read the action tables from a database, and replace the label table and every feature table there."""
        options = self.options
        login = {
            "user": options.user,
            "password": options.password_variable
            and os.environ[options.password_variable],
        }
        database = Database(
            options.url,
            {k: v for k, v in login.items() if v},
            options.connections,
            options.quote,
        )
        tables = {action: action for action in self.spec.actions} | dict(
            pair.split("=") for pair in options.tables
        )
        build_in_database(
            self.spark, database, tables, options.label_table, self.spec, options.prefix
        )

    def train(self) -> None:
        """Fit the churn model on counts, and save it to a new folder."""
        if (
            fit_count_model(as_summary(self._events()), self.spec).save(
                self.options.model
            )
            is None
        ):
            raise ValueError(
                "no model can be fitted: the settled labels are not of both classes"
            )

    def at_risk(self) -> None:
        """Rank the users of the last observed week with a saved model, replacing the result at_risk_users."""
        model = PipelineModel.load(self.options.model)
        last = self.spec.last_observed_day
        ranked = rank_at_risk(
            model, as_summary(self._events()), last - timedelta(days=6), last, self.spec
        )
        self._publish("at_risk_users", ranked)

    def query(self) -> None:
        """Run a ready-made query, such as a report or a model, and store its result under its name."""
        self._publish(
            self.options.name,
            discover_queries()[self.options.name](self.spark, self.options.sources),
        )

    def stream(self) -> None:
        """Run or resume a streaming job."""
        options, name = self.options, self.options.job
        place = self.spark, f"{options.target}/stream-{name}", self.spec
        if name == "scores":
            job = LiveScores(
                *place, PipelineModel.load(options.model), options.user_buckets
            )
            job.history.seed(self._events(), self.spec)
        else:
            job = (EVENT_STREAMS | FEED_STREAMS)[name](*place, options.user_buckets)
        if name in EVENT_STREAMS:
            rows = stream_events(
                self.spark, options.sources, self.spec, id_type=options.id_type
            )
        else:
            rows = stream_feed(self.spark, options.sources, id_type=options.id_type)
        if options.every:
            job.start(rows, processingTime=options.every).awaitTermination()
        else:
            job.catch_up(rows)


def _make_list_parser(kind: type) -> Callable[[str], tuple]:
    def comma_separated(text: str) -> tuple:
        return tuple(map(kind, text.split(",")))

    return comma_separated


def _build_settings_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--user-buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="user folders in a stored table",
    )
    settings = shared.add_argument_group(
        "settings", "Lists are comma-separated. Defaults suit the web product."
    )
    settings.add_argument("--actions", type=_make_list_parser(str), help="all actions")
    settings.add_argument(
        "--activity-actions",
        type=_make_list_parser(str),
        help="the actions that make a user active",
    )
    settings.add_argument(
        "--mean-actions",
        type=_make_list_parser(str),
        help="the actions whose mean times are stored",
    )
    settings.add_argument(
        "--start", type=date.fromisoformat, help="the first day to label"
    )
    settings.add_argument(
        "--end", type=date.fromisoformat, help="the day after the last day to label"
    )
    settings.add_argument(
        "--horizon-days", type=int, help="an absence this long is churn"
    )
    settings.add_argument(
        "--lookbacks",
        type=_make_list_parser(int),
        help="feature windows in days; 0 is all history",
    )
    settings.add_argument(
        "--period-lengths", type=_make_list_parser(int), help="calendar periods in days"
    )
    settings.add_argument(
        "--observed-through",
        type=date.fromisoformat,
        help="the last day that the logs cover",
    )
    settings.add_argument(
        "--compat", action="store_true", help="produce legacy feature values"
    )
    return shared


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="the JDBC address")
    parser.add_argument("--user")
    parser.add_argument(
        "--password-variable", help="the environment variable that holds the password"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="parallel connections per table"
    )
    parser.add_argument(
        "--quote",
        default="",
        help="the character around column names, if the database needs one",
    )
    parser.add_argument(
        "--tables",
        type=_make_list_parser(str),
        default=(),
        help="action=table, where the two names differ",
    )
    parser.add_argument("--label-table", default="churn_labels")
    parser.add_argument(
        "--prefix", default="", help="text before the name of every feature table"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsekit", description="Churn labels and features from action logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Commands], None],
        folders: Sequence[str] = tuple(PATH_ARGUMENT_HELP),
        takes_settings: bool = True,
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        parents = [_build_settings_parser()] if takes_settings else []
        subparser = subparsers.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=PATH_ARGUMENT_HELP[folder]
            )
        subparser.set_defaults(run=run)
        return subparser

    command(Commands.rebuild)
    command(Commands.labels)
    command(Commands.relabel)
    command(Commands.merge_labels, ["target"])
    command(Commands.features).add_argument("family", choices=FAMILIES)
    command(Commands.resume)
    command(Commands.matrix)
    command(Commands.index)
    command(Commands.lookup, ["target"]).add_argument("day", type=date.fromisoformat)
    command(Commands.ingest)
    command(Commands.refresh, ["target"])
    command(Commands.update)
    command(Commands.compact, ["target"])
    command(Commands.erase, ["target"]).add_argument(
        "--requests", required=True, help="Parquet table with a user_id"
    )
    closing = command(Commands.close_days)
    closing.add_argument(
        "--first-run",
        type=date.fromisoformat,
        required=True,
        help="the day the schedule began",
    )
    closing.add_argument(
        "--today",
        type=date.fromisoformat,
        required=True,
        help="the day that has just ended",
    )
    _add_database_options(command(Commands.database, []))
    for modelling in command(Commands.train, ["sources"]), command(Commands.at_risk):
        modelling.add_argument(
            "--model", required=True, help="folder of the saved model"
        )
    streaming = command(Commands.stream)
    streaming.add_argument("job", choices=[*EVENT_STREAMS, *FEED_STREAMS, "scores"])
    streaming.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; else catch up and stop",
    )
    streaming.add_argument(
        "--model", help="folder of the saved model, which scores needs"
    )
    for declaring in command(Commands.load_dumps), streaming:
        declaring.add_argument(
            "--id-type",
            choices=["bigint", "string"],
            default="bigint",
            help="the type of user ids",
        )
    command(Commands.query, takes_settings=False).add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    return parser


def _build_spec(options: argparse.Namespace) -> ChurnSpec:
    given = {
        field.name: getattr(options, field.name, None) for field in fields(ChurnSpec)
    }
    settings = {name: value for name, value in given.items() if value is not None}
    if "actions" in settings:
        settings.setdefault("mean_actions", None)
    return replace(WEB_PRODUCT, **settings)


def main(arguments: Sequence[str] | None = None) -> None:
    """Check the settings, and only then start Spark and run the command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "job", None) == "scores" and not options.model:
        parser.error("stream scores needs --model")
    try:
        spec = _build_spec(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lapsekit").setLevel(logging.INFO)
    options.run(
        Commands(SparkSession.getActiveSession() or build_session(), spec, options)
    )
