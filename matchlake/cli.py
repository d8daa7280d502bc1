"""Run the library's jobs on football fixtures and match statistics.

The exit status is 0 for success and 1 if a data check failed or a dry run found faults. Results
are printed whole, with tabs between the values, or written to the folder that --output names.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake import catalog, schemas
from matchlake.dashboard import views
from matchlake.ingest.collector import collect_runs
from matchlake.ingest.responses import filter_league_responses
from matchlake.loading.admission import validate_batches
from matchlake.loading.batches import Batches
from matchlake.loading.inserts import update_has_stats_flags
from matchlake.loading.loads import finish_open_loads, load_batches, opened_loads
from matchlake.loading.merges import merge_fixture_records, merge_stat_records
from matchlake.loading.salvage import load_and_recover_batches
from matchlake.marts import build as marts
from matchlake.marts.summary import AVERAGES
from matchlake.operators.keyed import union_all
from matchlake.plans import daily_runs
from matchlake.plans import refresh as refreshes
from matchlake.plans.corrections import apply_corrections
from matchlake.quality.clubs import map_batches_to_clubs
from matchlake.quality.models import Verdict, check_models
from matchlake.session import build_session
from matchlake.sources.dataset import Dataset, FromStore
from matchlake.sources.folders import Folder
from matchlake.sources.handoff_folder import (
    KINDS,
    HandoffFolder,
    documents_in_column,
    read_document,
)
from matchlake.sources.scratch import materialize
from matchlake.sources.store import Store
from matchlake.sources.tables import empty_dataframe, read_parquet
from matchlake.streaming import live, loads
from matchlake.streaming.inbox import LandingZone

_OUTPUT_HELP = "a new folder for the result, in Parquet"

# Each streaming job, and the schema of each inbox that it reads.
STREAMS = {
    "batches": (loads.load_arriving_batches, [schemas.HANDOFF_BATCHES_SCHEMA]),
    "matches": (loads.ingest_arriving_matches, [schemas.RESPONSES_SCHEMA]),
    "stats": (loads.ingest_arriving_stats, [schemas.RESPONSES_SCHEMA]),
    "scoreboard": (live.update_scoreboard, [schemas.FIXTURE_RECORDS_SCHEMA]),
    "summary": (live.update_live_summary, [schemas.STAT_RECORDS_SCHEMA]),
    "sides": (
        live.emit_complete_matches,
        [schemas.FIXTURE_RECORDS_SCHEMA, schemas.STAT_RECORDS_SCHEMA],
    ),
    "calls": (live.update_hourly_calls, [schemas.RESPONSES_SCHEMA]),
}


def init(spark: SparkSession, options: Namespace) -> None:
    """Create a store, empty or starting from the raw tables of a dataset."""
    if options.data:
        for table in Store.copy_of(Dataset(spark, options.data), options.store).tables:
            table.compact()
    else:
        Store(spark, options.store).create()


def collect(spark: SparkSession, options: Namespace) -> None:
    """Turn landed responses into hand-off files, passing over matches that have statistics."""
    store = Store(spark, options.store)
    collection = collect_runs(
        _read_responses(spark, options), store.matches.near, store.reports
    )
    collection.hand_off(HandoffFolder(Folder(spark, options.handoff)))
    _write_or_print(collection.counts(store.matches.read()), options.output)


def validate(spark: SparkSession, options: Namespace) -> int:
    """List the hand-off batches that could not be loaded alone, and change nothing."""
    store = Store(spark, options.store)
    verdicts = validate_batches(
        _read_batches(spark, options), store.teams.read(), store.matches.read()
    )
    faulty = materialize(verdicts.filter("NOT loadable"))
    _write_or_print(faulty.orderBy("batch_id"), options.output)
    return 0 if faulty.isEmpty() else 1


def load(spark: SparkSession, options: Namespace) -> None:
    """Load hand-off batches into the store, each whole or not at all."""
    outcome = load_batches(
        Store(spark, options.store), _read_batches(spark, options)
    ).outcome()
    _write_or_print(outcome.orderBy("batch_id"), options.output)


def salvage(spark: SparkSession, options: Namespace) -> None:
    """Load hand-off batches, recover the sound records of rejected ones and quarantine the rest."""
    outcomes = load_and_recover_batches(
        Store(spark, options.store), *_read_documents(spark, options)
    )
    _write_or_print(
        outcomes.orderBy("batch_id", "document", "fixture_key", "pos"), options.output
    )


def flag(spark: SparkSession, options: Namespace) -> None:
    """Flag the matches that have statistics, as is due after the streams have loaded some."""
    store = Store(spark, options.store)
    finish_open_loads(store)
    _write_or_print(update_has_stats_flags(store).select("fixture_id"), options.output)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Let newer fixture or statistics records correct the store, and list what changed."""
    store = Store(spark, options.store)
    merges = (
        (
            options.fixtures,
            schemas.FIXTURE_RECORDS_SCHEMA,
            merge_fixture_records,
            ["fixture_id"],
        ),
        (
            options.stats,
            schemas.STAT_RECORDS_SCHEMA,
            merge_stat_records,
            schemas.FIXTURE_TEAM_KEY,
        ),
    )
    if not (options.fixtures or options.stats):
        raise SystemExit("merge needs --fixtures, --stats or both")
    finish_open_loads(store)
    changes = (
        apply(store, read_parquet(Folder(spark, path), schema)).select("change", *key)
        for path, schema, apply, key in merges
        if path
    )
    _write_or_print(union_all(changes), options.output)


def correct(spark: SparkSession, options: Namespace) -> int:
    """Merge newer records, add their teams and set the flags, then build and check."""
    if not (options.fixtures or options.stats):
        raise SystemExit("correct needs --fixtures, --stats or both")
    tables = (
        (options.fixtures, schemas.FIXTURE_RECORDS_SCHEMA),
        (options.stats, schemas.STAT_RECORDS_SCHEMA),
    )
    records = (
        (
            read_parquet(Folder(spark, path), schema)
            if path
            else empty_dataframe(spark, schema)
        )
        for path, schema in tables
    )
    return _report_verdict(
        apply_corrections(Store(spark, options.store), *records).verdict
    )


def build(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the three marts from the store."""
    _write_or_print(
        marts.describe_models(marts.build_models(Store(spark, options.store)))
    )


def check(spark: SparkSession, options: Namespace) -> int:
    """Run the data checks on the staging views and the published marts."""
    store = Store(spark, options.store)
    return _report_verdict(check_models(store, marts.read_published_models(store)))


def refresh(spark: SparkSession, options: Namespace) -> int:
    """Collect, load, build and check, from all the given responses."""
    published = refreshes.refresh(
        Store(spark, options.store), _read_responses(spark, options)
    )
    return _report_verdict(published.verdict)


def resume(spark: SparkSession, options: Namespace) -> int:
    """Finish an interrupted load from the store alone, then build and check."""
    return _report_verdict(refreshes.publish(Store(spark, options.store)).verdict)


def daily(spark: SparkSession, options: Namespace) -> int:
    """Refresh from the collector runs that the store has not handled yet."""
    published = daily_runs.process_new_runs(
        Store(spark, options.store), _read_responses(spark, options)
    )
    if published is None:
        print("no new runs")
        return 0
    return _report_verdict(published.verdict)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Take in the files that have arrived since a streaming job's last start."""
    job, inbox_schemas = STREAMS[options.job]
    if len(options.inbox) != len(inbox_schemas):
        raise SystemExit(
            f"the job {options.job} reads {len(inbox_schemas)} inbox folder(s)"
        )
    inboxes = (
        LandingZone(Folder(spark, path), s)
        for path, s in zip(options.inbox, inbox_schemas)
    )
    job(Store(spark, options.store), *(inbox.stream() for inbox in inboxes))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Fold each table's small writes into one, and list the data that is no longer read."""
    store = Store(spark, options.store)
    finish_open_loads(store)
    published = [marts.get_mart_table(store, name) for name in marts.MARTS]
    streamed = [
        live.scoreboard(store),
        live.hourly_calls(store),
        live.complete_matches(store),
    ]
    state = [
        *loads.get_stats_staging_tables(store),
        *live.get_match_sides_staging_tables(store),
        daily_runs.run_log(store),
    ]
    for table in (*store.tables, *published, *streamed, *state):
        table.compact()
    done = opened_loads(
        store, but={load.tag for load in daily_runs.find_unlogged_loads(store)}
    )
    for path in [*store.superseded(), *(load.folder.path for load in done)]:
        print(path)


def serve(spark: SparkSession, options: Namespace) -> None:
    """List the options and defaults of the dashboard's selectors, from the published marts."""
    served = refreshes.serve(Store(spark, options.store))
    _write_or_print(served.orderBy("selector", "position"), options.output)


def leaderboard(spark: SparkSession, options: Namespace) -> None:
    """Show all teams of the published team mart on one average, the highest first."""
    ranked = views.leaderboard(
        _read_mart(spark, options, marts.TEAM_SUMMARY), options.metric
    )
    _write_or_print(
        ranked.orderBy("value", "position", ascending=False), options.output
    )


def match(spark: SparkSession, options: Namespace) -> None:
    """Show one match of the published details mart, by default the latest."""
    details = _read_mart(spark, options, marts.MATCH_DETAILS)
    if options.fixture is None:
        chosen = views.get_latest_match(details)
    else:
        chosen = views.find_match(details, options.fixture)
    _write_or_print(views.with_captions(chosen).select("headline", "caption"))
    _write_or_print(views.build_chart_series(chosen))


def compare(spark: SparkSession, options: Namespace) -> None:
    """Compare two teams of the published team mart."""
    _write_or_print(
        views.compare_pair(
            _read_mart(spark, options, marts.TEAM_SUMMARY), *options.teams
        )
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a dataset, on a store, or on a store with a dataset's other tables."""
    run = catalog.get_all_queries()[options.name]
    if not (options.data or options.store):
        raise SystemExit("query needs --data, --store or both")
    try:
        arguments = catalog.parse_arguments(run, options.set)
    except ValueError as error:
        raise SystemExit(str(error)) from None
    source = FromStore(options.store, options.data) if options.store else options.data
    _write_or_print(run(spark, source, **arguments), options.output)


def make_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def on_store(command) -> argparse.ArgumentParser:
        about = catalog.get_description(command)
        added = commands.add_parser(command.__name__, help=about, description=about)
        added.set_defaults(command=command)
        added.add_argument("--store", required=True, help="the store's folder")
        if command in (
            collect,
            validate,
            load,
            salvage,
            flag,
            merge,
            serve,
            leaderboard,
        ):
            added.add_argument("--output", help=_OUTPUT_HELP)
        return added

    def on_responses(command) -> argparse.ArgumentParser:
        added = on_store(command)
        added.add_argument(
            "--responses", required=True, help="the landing table, in Parquet"
        )
        added.add_argument(
            "--league", type=int, help="take only the runs for this league id"
        )
        added.add_argument(
            "--season", type=int, help="take only the runs for this season"
        )
        added.add_argument(
            "--round", help="take only the runs that could list this round"
        )
        return added

    on_store(init).add_argument(
        "--data", help="a dataset folder with the three raw tables"
    )
    on_responses(collect).add_argument(
        "--handoff", required=True, help="the folder to write"
    )
    for command in (validate, load, salvage):
        loading = on_store(command)
        if command is not salvage:
            loading.add_argument(
                "--clubs", action="store_true", help="take new team ids as clubs"
            )
        source = loading.add_mutually_exclusive_group(required=True)
        source.add_argument("--handoff", help="a folder of hand-off files")
        source.add_argument("--batches", help="a table of hand-off batches, in Parquet")
        source.add_argument(
            "--files", nargs=2, metavar=("FIXTURES", "STATS"), help="one batch"
        )
    for command in (merge, correct):
        merging = on_store(command)
        merging.add_argument(
            "--fixtures", help="a table of fixture records, in Parquet"
        )
        merging.add_argument(
            "--stats", help="a table of statistics records, in Parquet"
        )
    for command in (build, check, resume, flag, compact, serve):
        on_store(command)
    for command in (refresh, daily):
        on_responses(command)
    streaming = on_store(stream)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--inbox", required=True, nargs="+", help="where Parquet files arrive"
    )
    on_store(leaderboard).add_argument(
        "--metric", choices=AVERAGES, default=views.DEFAULT_METRIC
    )
    on_store(match).add_argument("--fixture", type=int, help="the fixture id")
    on_store(compare).add_argument("teams", nargs=2, metavar="TEAM")

    queries = catalog.get_all_queries()
    querying = commands.add_parser(
        "query",
        help=catalog.get_description(query),
        epilog="\n".join(_format_help_line(name, run) for name, run in queries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    querying.set_defaults(command=query)
    querying.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    querying.add_argument("--data", help="the dataset's folder")
    querying.add_argument(
        "--store", help="a store to take the teams, matches and statistics from"
    )
    querying.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    querying.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = make_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    return options.command(spark or build_session(), options) or 0


def _format_help_line(name: str, run: catalog.Query) -> str:
    parameters = "".join(
        f" [{parameter}]" for parameter in catalog.get_parameter_types(run)
    )
    return f"{name:26}{catalog.get_description(run)}{parameters}"


def _read_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    landed = read_parquet(Folder(spark, options.responses), schemas.RESPONSES_SCHEMA)
    return filter_league_responses(
        landed, options.league, options.season, options.round
    )


def _read_documents(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """The fixtures documents and the statistics documents that the options name."""
    if options.handoff:
        return [
            HandoffFolder(Folder(spark, options.handoff)).read(kind) for kind in KINDS
        ]
    if options.files:
        return [read_document(spark, path) for path in options.files]
    table = read_parquet(Folder(spark, options.batches), schemas.HANDOFF_BATCHES_SCHEMA)
    return [documents_in_column(table, f"{kind}_json") for kind in KINDS]


def _read_batches(spark: SparkSession, options: Namespace) -> Batches:
    batches = Batches.from_documents(*_read_documents(spark, options))
    if not options.clubs:
        return batches
    store = Store(spark, options.store)
    return map_batches_to_clubs(batches, store.teams.read(), store.matches.read())


def _read_mart(spark: SparkSession, options: Namespace, name: str) -> DataFrame:
    return marts.get_mart_table(Store(spark, options.store), name).read()


def _report_verdict(verdict: Verdict) -> int:
    _write_or_print(verdict.report)
    return 0 if verdict.passed else 1


def _write_or_print(rows: DataFrame, output: str | None = None) -> None:
    """Write all rows to a folder, or print them one partition at a time."""
    if output:
        rows.write.parquet(output)
        return
    print(*rows.columns, sep="\t")
    for row in rows.selectExpr(
        *(f"string({name})" for name in rows.columns)
    ).toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")
