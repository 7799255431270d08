"""End-to-end CLI tests that run every command in sequence against small shared data stores."""

import json
import shlex

import pytest

from newssift.cli.commands import COMMANDS
from newssift.cli.main import main
from newssift.schemas import (
    GLOSSARY_SCHEMA,
    MODEL_CALL_SCHEMA,
    MODEL_TERM_SCHEMA,
    OUTLET_SCHEMA,
)
from newssift.sources.folders import ParquetTable
from newssift.sources.lake import Lake
from tests.support import april_timestamp, create_df

FEEDS = "--feeds @/feeds.jsonl --payloads @/landing --layout files"
TOPIC = "--topic @/topic"
TABLE = "--database @"
LAKE = "--lake @/lake"
SERVICES = "--glossary @/glossary --model-terms @/terms"

# Each step is (command line, table or lake to check, expected row count after the command).
STEPS = [
    ("fetch --feeds @/feeds.jsonl --payloads @/fetched --retry-delay 0", "fetched", 2),
    (f"ingest {FEEDS} {TOPIC}", "topic", 3),
    (f"ingest-new {FEEDS} {TOPIC} --register @/register", "topic", 5),
    (f"stream-ingest {FEEDS} {TOPIC} --checkpoint @/c0", "topic", 8),
    (
        f"enrich {TOPIC} {TABLE} {LAKE} {SERVICES} --checkpoint @/c1 --calls @/asked",
        "lake",
        8,
    ),
    (f"repair {TOPIC} {TABLE} {LAKE} {SERVICES} --calls @/asked", "asked", 8),
    (
        f"cycle {FEEDS} {TOPIC} {TABLE} {LAKE} {SERVICES} --checkpoint @/c1 --report @/r --slot 2000-01-01",
        "lake",
        8,
    ),
    (f"audit {TABLE} --report @/report.json --as-of 2025-04-01", "news_articles", 8),
    (
        f"classify {TOPIC} {SERVICES} --max-calls 2 --output @/classified",
        "classified",
        8,
    ),
    (f"reprocess {LAKE} {SERVICES} --target @/lake2", "lake2", 8),
    (f"reprocess-days {LAKE} {SERVICES} --days 2000-01-01 2999-01-01", "lake", 8),
    (f"append-backlog {TOPIC} --lake @/lake2 {SERVICES}", "lake2", 16),
    (f"compact {LAKE}", "lake", 8),
    (f"load-table {LAKE} {TABLE}", "news_articles", 16),
    (f"backfill {TABLE} {LAKE}", "lake", 16),
    (f"replay {LAKE} --topic @/replayed", "replayed", 16),
    (f"refresh-verdicts {TABLE} {SERVICES}", "news_articles", 16),
    (f"rescore {TABLE} {SERVICES} --calls @/calls", "news_articles", 16),
    (f"upsert {TOPIC} {TABLE} {SERVICES}", "current_articles", 2),
    (f"verify {TABLE} --outlets @/outlets --output @/verified", "verified", 1),
    ("expired --store @/lake --retention 24", "lake", 16),
    (f"collapse {TABLE} --output @/collapsed", "collapsed", 2),
    (f"screen {TOPIC} --output @/accepted --quarantine @/quarantine", "quarantine", 8),
    (f"train {LAKE} --model @/model", "lake", 16),
    (
        f"stream-scores {TOPIC} --checkpoint @/c2 --model @/model --output @/scores",
        "scores",
        8,
    ),
    (f"stream-new-articles {TOPIC} --checkpoint @/c3 --output @/new", "new", 2),
    (
        f"stream-current-articles {TOPIC} --checkpoint @/c4 --output @/current",
        "current",
        2,
    ),
    (f"stream-quality {TOPIC} --checkpoint @/c5 --report @/running.json", "topic", 8),
    (
        f"stream-windows --topic @/replayed {SERVICES} --checkpoint @/c6 --output @/windows",
        "windows",
        2,
    ),
    (
        "stream-sessions --topic @/replayed --checkpoint @/c7 --output @/sessions",
        "sessions",
        2,
    ),
    (
        f"stream-known-fakes {TOPIC} {TABLE} --checkpoint @/c8 --output @/alerts",
        "alerts",
        8,
    ),
    (f"stream-corroboration {TOPIC} --checkpoint @/c9 --output @/pairs", "pairs", 1),
    ("plan total_records --snapshot SNAPSHOT --output @/total", "total", 1),
]


@pytest.fixture
def run(spark, tmp_path, data_dir):
    return lambda command: main(
        shlex.split(command.replace("@", str(tmp_path)).replace("SNAPSHOT", data_dir)),
        spark,
    )


def test_all_commands_run_end_to_end(spark, tmp_path, run):
    feeds = [
        {
            "feed_id": n,
            "source": f"Outlet {n}",
            "kind": "rss",
            "url": "",
            "item_limit": n,
        }
        for n in (1, 2)
    ]
    (tmp_path / "feeds.jsonl").write_text("\n".join(map(json.dumps, feeds)))
    for feed_id in ("1", "2"):
        (tmp_path / "landing" / feed_id).mkdir(parents=True)
        item = "<item><title>Un canular sur le prix du lait</title></item>"
        (tmp_path / "landing" / feed_id / "body.xml").write_text(item * 2)
    create_df(spark, GLOSSARY_SCHEMA, [("canular", "hoax")]).write.parquet(
        f"{tmp_path}/glossary"
    )
    create_df(spark, OUTLET_SCHEMA, [("Outlet 1", "press", "fr")]).write.parquet(
        f"{tmp_path}/outlets"
    )
    create_df(spark, MODEL_TERM_SCHEMA, [("hoax", 1)]).write.parquet(
        f"{tmp_path}/terms"
    )
    create_df(
        spark,
        MODEL_CALL_SCHEMA,
        [(1, 1, april_timestamp(0), None, None, None, None, None)],
    ).write.parquet(f"{tmp_path}/calls")

    for command, store, expected_count in STEPS:
        assert run(command) == 0
        path = f"{tmp_path}/{store}"
        table = (
            Lake(spark, path)
            if store.startswith("lake")
            else ParquetTable(spark, path, "source string")
        )
        output_df = (
            table.read()
            if (tmp_path / store / "_commits").exists()
            else spark.read.parquet(path)
        )
        assert output_df.count() == expected_count, command
    for report in ("report.json", "running.json"):
        assert (
            json.loads((tmp_path / report).read_text())["data_quality"]["metrics"][
                "total_records"
            ]
            == 8
        )
    assert len({command.split()[0] for command, *_ in STEPS}) == len(COMMANDS)


def test_audit_fails_on_unreadable_table(run):
    assert run(f"audit {TABLE} --report @/report.json") == 1
