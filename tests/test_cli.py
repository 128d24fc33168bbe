"""End-to-end tests for the CLI commands on a small data lake."""

import inspect
import json
import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from farelake.analytics.catalogue import ANALYSES
from farelake.cli import COMMANDS, main
from farelake.cli.streams import STREAMS
from farelake.jobs.zone_lookup import ZoneLookup
from farelake.plans.catalogue import get_all_queries
from farelake.schema import DELIVERY_SCHEMA, ZONE_REVISION_SCHEMA
from farelake.sources.datasets import read_dataset
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import MARCH_FILE, to_arrow_table, trip, write_parquet_file

PROJECT_ROOT = Path(__file__).parents[1]


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        capsys.readouterr()
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def result_of(spark, run, tmp_path):
    def run_and_read_result(*args):
        run(*args, "--save", tmp_path / "result")
        return read_dataset(spark, f"{tmp_path}/result")

    return run_and_read_result


@pytest.fixture
def source(tmp_path):
    trips = [trip(fare=12.5), trip(route=(1, 2), fare=70.0), trip(fare=0.0)]
    write_parquet_file(to_arrow_table(trips), tmp_path / "source" / MARCH_FILE, "zstd")
    samples.write_zone_csv(tmp_path / "source/zones.csv")
    return tmp_path / "source"


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Load a lake and return the CLI arguments for its relative root path and silver database."""
    base_dir = Path(os.path.relpath(tmp_path_factory.mktemp("cli")))
    for day in (1, 2):
        trips = [
            trip(f"2024-03-0{day} 08:00", payment_type=code) for code in (1, 1, 2, 9)
        ]
        write_parquet_file(
            to_arrow_table(trips), base_dir / f"source/tripdata_2024-03_{day}.parquet"
        )
    samples.write_zone_csv(base_dir / "source/zones.csv")
    lake_args = (
        "--root",
        str(base_dir / "lake"),
        "--database",
        f"silver_{uuid.uuid4().hex}",
    )
    main(
        [
            "reload",
            "--source",
            str(base_dir / "source"),
            *lake_args,
            "--target",
            "sqlite::memory:",
        ]
    )
    return lake_args


def test_pipeline_ingests_serves_and_applies_corrections(spark, run, source, tmp_path):
    root_args = ("--root", tmp_path / "lake")
    silver_args = (*root_args, "--database", f"silver_{uuid.uuid4().hex}")
    target_args = ("--target", f"gold_{uuid.uuid4().hex}")

    def get_zone_revenues():
        page = json.loads(
            run("page", "zone_performance", *root_args, *target_args, "--limit", -1)
        )
        return [row["total_revenue"] for row in page["data"]]

    assert "_snappy" in run("recompress", "--source", source)
    run(
        "bronze",
        "--trips",
        source / "*_snappy.parquet",
        "--zones",
        source / "zones.csv",
        *root_args,
    )
    run("silver", *silver_args)
    run("gold", *silver_args, *target_args)
    assert get_zone_revenues() == [70.0, 12.5]
    assert "Moyenne : 41.25 $" in run("view", "fare_profile", *root_args, *target_args)
    run("quarantine", *root_args, "--output", tmp_path / "screened")
    assert read_dataset(spark, f"{tmp_path}/screened/quarantine").count() == 1

    late_path = tmp_path / "late.parquet"
    write_parquet_file(
        to_arrow_table(
            samples.make_delivery([trip()], MARCH_FILE, "2025-01-01"), DELIVERY_SCHEMA
        ),
        late_path,
    )
    assert "|-7250" in run("diff", "--deliveries", late_path, *root_args)
    run(
        "update-marts", "--deliveries", late_path, *silver_args, *target_args, "--start"
    )
    assert get_zone_revenues() == [10.0]
    ranking_df = spark.table(f"{silver_args[-1]}.revenue_par_zone_heure")
    assert_same_rows(ranking_df, [(8, 10.0, 1, "Twin")])
    assert "Moyenne : 10.00 $" in run("view", "fare_profile", *root_args, *target_args)
    assert "1 days of bronze and 1 days of silver" in run(
        "merge", "--deliveries", late_path, *silver_args
    )
    assert "2024" not in run("reconcile", *silver_args)
    assert "0 days" in run("repair", *silver_args)
    assert "0 days" in run("compact", *root_args)

    revisions_path = tmp_path / "revisions.parquet"
    write_parquet_file(
        to_arrow_table(samples.ZONE_REVISIONS, ZONE_REVISION_SCHEMA), revisions_path
    )
    run("revise-zones", "--revisions", revisions_path, *root_args, "--start", "--land")
    assert (
        ZoneLookup(spark, f"{tmp_path}/lake/zone_lookup")
        .read()
        .where("zone = 'New'")
        .count()
    )
    assert "1 days" in run("repair", *silver_args)
    assert "|Renamed " in run("report", "zone_performance", *silver_args)

    assert "dm_payment_analysis" in run(
        "reload", "--source", source, *silver_args, *target_args
    )
    assert get_zone_revenues() == [70.0, 12.5]


def test_page_requests_are_served_from_sqlite(
    run, result_of, lake, odd_tables, tmp_path
):
    target_args = ("--target", f"sqlite:{tmp_path}/marts.db")
    run("gold", *lake, *target_args)
    pages_args = (
        "pages",
        "--requests",
        f"{odd_tables}/page_requests.parquet",
        *lake[:2],
        *target_args,
    )
    row_count = result_of(*pages_args).count()
    assert (
        result_of(*pages_args, "--json").groupBy().sum("row_count").first()[0]
        == row_count
        > 0
    )


def test_reports_filter_by_date_range(result_of, lake):
    all_days_df = result_of("report", "payment_analysis", *lake)
    assert_same_rows(
        all_days_df, [("Credit card", 4, 10.0, 40.0), ("Cash", 2, 10.0, 20.0)]
    )
    second_day_df = result_of(
        "report", "hourly_demand", *lake, "--first-day", "2024-03-02"
    )
    assert_same_rows(second_day_df, [(8, 3, 10.0)])
    first_day_df = result_of(
        "report", "unmatched_codes", *lake, "--last-day", "2024-03-01"
    )
    assert_same_rows(first_day_df.select("code", "row_count"), [(9, 1)])
    assert (
        result_of("report", "daily_demand_trend", *lake, "--set", "year=2024").count()
        == 4 * 366
    )


def test_new_process_reads_existing_tables_and_writes_log_file(lake, tmp_path):
    _, root, *database_args = lake
    args = [
        "--log-file",
        "run.log",
        "report",
        "hourly_demand",
        "--last-day",
        "2024-03-01",
    ]
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "farelake",
            *args,
            "--root",
            os.path.abspath(root),
            *database_args,
        ],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(PROJECT_ROOT)},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "|8          |3          |10.0    |" in result.stdout
    assert "Finished report" in (tmp_path / "run.log").read_text()


def test_all_analyses_use_a_supported_input_layer():
    for analysis in ANALYSES.values():
        assert next(iter(inspect.signature(analysis).parameters)) in ("trips", "silver")


@pytest.mark.parametrize("kind, expected", [("duration", 10.0), ("cash", 1 / 3)])
def test_trained_model_scores_later_trips(
    run, result_of, lake, tmp_path, kind, expected
):
    model_args = (kind, "--model", tmp_path / "model.json", *lake)
    run("train", *model_args, "--last-day", "2024-03-01")
    predictions = result_of("score", *model_args, "--first-day", "2024-03-02").collect()
    assert [row[-1] for row in predictions] == pytest.approx([expected] * 3, rel=1e-3)


@pytest.mark.parametrize(
    "stream, rows", [("bronze", 3), ("silver", 2), ("zone-hours", 2)]
)
def test_streams_write_expected_row_counts(
    run, result_of, source, tmp_path, stream, rows
):
    run(
        "stream",
        stream,
        "--source",
        source,
        "--zones",
        source / "zones.csv",
        "--root",
        tmp_path,
    )
    assert result_of("stream-output", stream, "--root", tmp_path).count() == rows


def test_load_zones_and_word_count_commands(spark, run, source, tmp_path):
    csv_path = source / "zones.csv"
    assert "loaded" in run(
        "load-zones", "--zones", csv_path, "--output", tmp_path / "edition"
    )
    run("word-count", "--source", csv_path, "--output", tmp_path / "words")
    assert not read_dataset(spark, f"{tmp_path}/words").isEmpty()


def test_named_queries_are_listed_and_take_parameters(run, result_of, odd_tables):
    assert "zone_performance: Which pickup zones earn the most" in run("queries")
    assert (
        result_of(
            "query", "top_zones", "--tables", odd_tables, "--set", "count=2"
        ).count()
        == 2
    )
    period_args = ("--set", "first_day=2009-01-01", "--set", "last_day=2009-01-01")
    assert "|Twin" in run(
        "query", "zone_performance_for_period", "--tables", odd_tables, *period_args
    )


@pytest.mark.parametrize(
    "words, complaint",
    [
        (("report", "daily_demand_trend"), "'year'"),
        (("report", "revenue_cube", "--set", "depth=2"), "'depth'"),
        (("report", "revenue_cube", "--set", "depth"), "NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_descriptive_error(
    run, lake, capsys, words, complaint
):
    with pytest.raises(SystemExit):
        run(*words, *lake)
    assert complaint in capsys.readouterr().err


def test_save_rejects_overwriting_lake_root(run, lake):
    with pytest.raises(ValueError, match="would destroy"):
        run("report", "hourly_demand", *lake, "--save", lake[1])


def test_readme_lists_all_commands_streams_and_queries():
    readme = (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")
    names = [
        *(command.name for command in COMMANDS),
        *STREAMS,
        *ANALYSES,
        *get_all_queries(),
    ]
    assert [name for name in names if f"`{name}`" not in readme] == []
