"""CLI subcommands. Each takes its name and help text from its function and docstring, and may return an exit code."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime, timedelta

from newssift import schemas, sizing
from newssift.cli.catalog import available_plans, plan_choice
from newssift.cli.options import (
    Setup,
    feed_options,
    lake_options,
    report_options,
    service_options,
    stream_options,
    table_options,
    topic_options,
)
from newssift.jobs import ingest as ingest_jobs
from newssift.jobs import lake as lake_jobs
from newssift.jobs import repair as repair_jobs
from newssift.jobs import reprocess as reprocess_jobs
from newssift.jobs import serving, training
from newssift.jobs.cycle import PipelineRunner
from newssift.jobs.fetch import RETRY_DELAY, fetch_feeds
from newssift.jobs.report import report_quality
from newssift.operators import classify as classification
from newssift.operators.audit import FAILED
from newssift.operators.messages import decode_messages
from newssift.operators.verification import VERIFIED_ARTICLE_SCHEMA
from newssift.sources.folders import FolderStore, ParquetTable
from newssift.sources.lake import DayRange, Lake
from newssift.sources.logs import ParquetLog
from newssift.sources.sessions import SessionTable
from newssift.streaming import alerts, articles, enrichment, monitors

Options = Callable[[ArgumentParser], object]
Command = Callable[[Setup], int | None]

COMMANDS: dict[Command, tuple[Options, ...]] = {}


def _register_command(*options: Options) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        COMMANDS[command] = options
        return command

    return register


def _option(name: str, help_text: str, **kwargs: object) -> Options:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def _duration_parser(unit: str) -> Callable[[str], timedelta]:
    return lambda value: timedelta(**{unit: float(value)})


_calls_option = _option(
    "--calls",
    "folder in which every call to the model is logged, for the repair command",
)
_memory_option = _option(
    "--memory", "folder in which the model's answers are kept between runs"
)
_output_option = _option("--output", "folder of the output table", required=True)
_load_id_option = _option(
    "--load-id", "names this load, so that running it again adds nothing"
)


@_register_command(
    _option("--feeds", "the feed list, as Parquet or JSON lines", required=True),
    _option("--payloads", "folder of the table of fetched bodies", required=True),
    _option(
        "--retry-delay",
        "seconds before the second try",
        type=_duration_parser("seconds"),
        default=RETRY_DELAY,
    ),
    _load_id_option,
)
def fetch(setup: Setup) -> None:
    """Fetch each feed's payload into the landing zone, retrying unresponsive feeds once."""
    fetch_feeds(
        setup.feeds(),
        setup.args.payloads,
        setup.args.load_id,
        retry_delay=setup.args.retry_delay,
    )


@_register_command(feed_options, topic_options, _load_id_option)
def ingest(setup: Setup) -> None:
    """Publish articles from all payloads in the landing zone to the topic."""
    ingest_jobs.ingest_feeds(
        setup.feeds(), setup.landing().read(), setup.topic(), setup.args.load_id
    )


@_register_command(
    feed_options,
    topic_options,
    _option("--register", "folder of the articles published so far", required=True),
)
def ingest_new(setup: Setup) -> None:
    """Publish new articles, skipping those published by previous runs."""
    registry = ingest_jobs.PublishedArticleRegistry(setup.spark, setup.args.register)
    registry.ingest_new_articles(setup.feeds(), setup.landing().read(), setup.topic())


@_register_command(feed_options, topic_options, stream_options)
def stream_ingest(setup: Setup) -> None:
    """Publish articles as payloads arrive in the landing zone."""
    enrichment.start_ingestion(
        setup.feeds(), setup.landing(), setup.topic(), setup.run()
    ).awaitTermination()


@_register_command(
    topic_options,
    table_options,
    lake_options,
    service_options,
    stream_options,
    _option(
        "--on-error",
        "what to do when a sink fails",
        choices=["stop", "continue"],
        default="stop",
    ),
    _calls_option,
)
def enrich(setup: Setup) -> None:
    """Classify the topic's messages and append them to the serving table and the lake."""
    stores = (setup.topic(), setup.table(), setup.lake())
    query = enrichment.start_enrichment(
        *stores, setup.classifier(), setup.run(), setup.args.on_error, setup.calls()
    )
    query.awaitTermination()


@_register_command(table_options, report_options)
def audit(setup: Setup) -> int:
    """Audit the serving table and overwrite the report. Fails only if the table can't be read."""
    return _exit_code(
        report_quality(setup.spark, setup.table(), setup.args.as_of, setup.args.report)
    )


@_register_command(
    feed_options,
    topic_options,
    table_options,
    lake_options,
    service_options,
    _option(
        "--checkpoint",
        "shared folder in which all runs keep their progress on the topic",
        required=True,
    ),
    _option("--report", "path of the JSON report", required=True),
    _option(
        "--slot",
        "start of the six-hour slot, in UTC",
        required=True,
        type=datetime.fromisoformat,
    ),
    _calls_option,
)
def cycle(setup: Setup) -> int:
    """Ingest, enrich and audit for one six-hour slot."""
    args = setup.args
    stores = (setup.topic(), setup.table(), setup.lake())
    runner = PipelineRunner(
        *stores, setup.classifier(), args.checkpoint, args.report, setup.calls()
    )
    return _exit_code(
        runner.run(setup.feeds(), setup.landing().read(), args.slot).data_quality
    )


@_register_command(topic_options, service_options, _output_option, _memory_option)
def classify(setup: Setup) -> None:
    """Classify all messages in the topic and write them to a new table."""
    decoded_df = decode_messages(sizing.spread(setup.topic().read())).drop("value")
    classification.classify(
        decoded_df, setup.classifier(), setup.args.memory
    ).write.parquet(setup.args.output)


@_register_command(
    lake_options,
    service_options,
    _option("--target", "folder of the new lake", required=True),
    _memory_option,
)
def reprocess(setup: Setup) -> None:
    """Recompute classifications and dates for the entire lake and write them to a new lake."""
    target = Lake(setup.spark, setup.args.target)
    reprocess_jobs.reprocess_history(
        setup.lake(), target, setup.classifier(), setup.args.memory
    )


@_register_command(
    lake_options,
    service_options,
    _option(
        "--days",
        "first and last day folder",
        required=True,
        nargs=2,
        type=date.fromisoformat,
    ),
)
def reprocess_days(setup: Setup) -> None:
    """Reclassify a range of the lake's date partitions in place."""
    reprocess_jobs.reprocess_days(
        setup.lake(), DayRange(*setup.args.days), setup.classifier()
    )


@_register_command(topic_options, lake_options, service_options, _load_id_option)
def append_backlog(setup: Setup) -> None:
    """Append all messages in the topic to the lake in one batch."""
    lake_jobs.append_backlog(
        sizing.spread(setup.topic().read()),
        setup.lake(),
        setup.classifier(),
        setup.args.load_id,
    )


@_register_command(lake_options)
def compact(setup: Setup) -> None:
    """Compact the lake into fewer files, partitioned by UTC date."""
    lake_jobs.compact_lake(setup.lake())


@_register_command(table_options, lake_options)
def backfill(setup: Setup) -> None:
    """Backfill the lake with rows that exist only in the serving table."""
    lake_jobs.backfill_lake(setup.table().read(), setup.lake())


@_register_command(lake_options, topic_options, _load_id_option)
def replay(setup: Setup) -> None:
    """Publish every row of the lake to the topic."""
    ingest_jobs.publish_articles(setup.lake().read(), setup.topic(), setup.args.load_id)


@_register_command(lake_options, table_options, _load_id_option)
def load_table(setup: Setup) -> None:
    """Append every row of the lake to the serving table."""
    setup.table().append(setup.lake().read(), setup.args.load_id)


@_register_command(table_options, service_options)
def refresh_verdicts(setup: Setup) -> None:
    """Recompute all verdicts in the serving table."""
    serving.refresh_verdicts(setup.table(), setup.classifier())


@_register_command(
    table_options,
    service_options,
    _option("--calls", "the model's call log, as Parquet", required=True),
)
def rescore(setup: Setup) -> None:
    """Reclassify rows whose model calls may have failed."""
    calls_df = setup.parquet(setup.args.calls, schemas.MODEL_CALL_SCHEMA)
    repair_jobs.rescore_unanswered(setup.table(), calls_df, setup.classifier())


@_register_command(
    topic_options,
    table_options,
    lake_options,
    service_options,
    _option(
        "--calls", "folder of the call log that enrich or cycle has kept", required=True
    ),
)
def repair(setup: Setup) -> None:
    """Retry messages whose model calls failed, and update the serving table and the lake."""
    repair_jobs.repair_outage(
        setup.topic().read(),
        setup.calls(),
        [setup.table(), setup.lake()],
        setup.classifier(),
    )


@_register_command(
    table_options,
    _output_option,
    _option("--outlets", "the list of outlets, as Parquet", required=True),
)
def verify(setup: Setup) -> None:
    """Write each article's verification status with its evidence."""
    target = ParquetTable(setup.spark, setup.args.output, VERIFIED_ARTICLE_SCHEMA)
    serving.write_verified(
        setup.table().read(),
        setup.parquet(setup.args.outlets, schemas.OUTLET_SCHEMA),
        target,
    )


@_register_command(
    _option("--store", "folder of a lake or of a Parquet table", required=True),
    _option(
        "--retention",
        "hours for which replaced data stays readable",
        required=True,
        type=_duration_parser("hours"),
    ),
)
def expired(setup: Setup) -> None:
    """List the paths of superseded and orphaned data that can be deleted."""
    for path in FolderStore(setup.spark, setup.args.store, schema="").expire(
        setup.args.retention
    ):
        print(path)


@_register_command(
    topic_options,
    table_options,
    service_options,
    _option(
        "--current", "name of the table of current articles", default="current_articles"
    ),
)
def upsert(setup: Setup) -> None:
    """Upsert topic messages into the current articles table, seeding it from the serving table if empty."""
    current_table = setup.table(setup.args.current)
    current_table.create()
    if current_table.read().isEmpty():
        serving.write_current_articles(setup.table().read(), current_table)
    serving.upsert_articles(current_table, setup.topic().read(), setup.classifier())


@_register_command(table_options, _output_option)
def collapse(setup: Setup) -> None:
    """Write a deduplicated copy of the serving table with one row per article."""
    serving.write_deduplicated(
        setup.table().read(),
        ParquetTable(setup.spark, setup.args.output, serving.DEDUPLICATED_SCHEMA),
    )


@_register_command(
    topic_options,
    _output_option,
    _option("--quarantine", "folder for rejected messages", required=True),
    _load_id_option,
)
def screen(setup: Setup) -> None:
    """Validate the topic's messages, writing accepted articles and quarantining the rest."""
    accepted_log = ParquetLog(
        setup.spark, setup.args.output, ingest_jobs.ACCEPTED_SCHEMA
    )
    quarantine_log = ParquetLog(
        setup.spark, setup.args.quarantine, ingest_jobs.QUARANTINE_SCHEMA
    )
    ingest_jobs.quarantine_messages(
        setup.topic().read(), accepted_log, quarantine_log, setup.args.load_id
    )


@_register_command(
    lake_options,
    _option("--model", "new JSON file for the model", required=True),
    _option(
        "--test-from",
        "hold out texts from this time on, for <model>.test.json",
        type=datetime.fromisoformat,
    ),
)
def train(setup: Setup) -> None:
    """Train a classifier on the lake's verdicts."""
    args = setup.args
    if args.test_from:
        training.train_and_evaluate(
            setup.lake().read(), args.test_from, args.model, f"{args.model}.test.json"
        )
    else:
        training.train_classifier(setup.lake().read(), args.model)


@_register_command(
    topic_options,
    stream_options,
    _output_option,
    _option("--model", "file of a trained model", required=True),
)
def stream_scores(setup: Setup) -> None:
    """Score incoming messages with a trained classifier."""
    enrichment.start_scoring(
        setup.topic(), setup.args.model, setup.args.output, setup.run()
    ).awaitTermination()


@_register_command(topic_options, stream_options, _output_option)
def stream_new_articles(setup: Setup) -> None:
    """Deduplicate the article stream."""
    articles.start_deduplication(
        setup.topic(), setup.args.output, setup.run()
    ).awaitTermination()


@_register_command(topic_options, stream_options, _output_option)
def stream_current_articles(setup: Setup) -> None:
    """Upsert the latest message for each source and title."""
    target = articles.current_article_table(setup.spark, setup.args.output)
    articles.start_upserting(setup.topic(), target, setup.run()).awaitTermination()


@_register_command(topic_options, stream_options, report_options)
def stream_quality(setup: Setup) -> None:
    """Update data quality metrics as messages arrive."""
    monitors.start_quality_metrics(
        setup.topic(), setup.args.as_of, setup.args.report, setup.run()
    ).awaitTermination()


@_register_command(topic_options, stream_options, service_options, _output_option)
def stream_windows(setup: Setup) -> None:
    """Count verdicts for each source and six-hour window."""
    target = monitors.verdict_window_table(setup.spark, setup.args.output)
    monitors.start_verdict_windows(
        setup.topic(), setup.classifier(), target, setup.run()
    ).awaitTermination()


@_register_command(topic_options, stream_options, _output_option)
def stream_sessions(setup: Setup) -> None:
    """Sessionize messages by source."""
    target = SessionTable(setup.spark, setup.args.output)
    monitors.start_scrape_sessions(
        setup.topic(), target, setup.run()
    ).awaitTermination()


@_register_command(topic_options, stream_options, table_options, _output_option)
def stream_known_fakes(setup: Setup) -> None:
    """Alert when a message repeats a headline that is flagged in the serving table."""
    target = alerts.known_fake_alert_table(setup.spark, setup.args.output)
    alerts.start_known_fake_alerts(
        setup.topic(), setup.table().read(), target, setup.run()
    ).awaitTermination()


@_register_command(topic_options, stream_options, _output_option)
def stream_corroboration(setup: Setup) -> None:
    """Report when two sources send the same headline within a day."""
    target = alerts.corroboration_table(setup.spark, setup.args.output)
    alerts.start_corroboration(setup.topic(), target, setup.run()).awaitTermination()


@_register_command(
    plan_choice,
    _option("--snapshot", "folder of the snapshot's tables", required=True),
    _option(
        "--output", "new folder for the result; without it the first rows are shown"
    ),
)
def plan(setup: Setup) -> None:
    """Run a predefined plan against a snapshot."""
    result_df = available_plans()[setup.args.plan](setup.spark, setup.args.snapshot)
    if setup.args.output:
        result_df.write.parquet(setup.args.output)
    else:
        result_df.show(truncate=60)


def _exit_code(data_quality: dict) -> int:
    return int(data_quality["status"] == FAILED)
