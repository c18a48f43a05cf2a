"""End-to-end CLI tests, from file ingestion to printed reports."""

import os

import pyarrow.parquet as pq
import pytest

from hindscore import cli
from hindscore.sources.warehouse import ADOPTABLE_TABLES
from tests import builders as make
from tests.awkward_tables import VALID_XML
from tests.support import utc


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner for a temporary warehouse that returns the exit code and output with spaces removed."""

    def run_command(*args):
        exit_code = cli.main(
            ["--warehouse", str(tmp_path / "warehouse"), *map(str, args)]
        )
        return exit_code, "".join(capsys.readouterr()).replace(" ", "")

    return run_command


def test_landed_files_are_ingested_and_scored(run, tmp_path):
    files = {
        "zones.csv": b"zone,c_region,icao,wban,lat,lon\nA,1,KA,,40,-75\n",
        "documents/location=A/date=2024-11-03/snapshot_040000Z.xml": VALID_XML.encode(),
        "stations/KA/2024-11-03.csv": b"station,valid,tmpf\nA,2024-11-03 07:53,60\n",
        "exports/1/export.csv": make.vendor_csv(("11/3/2024", 3, 10, 1, 4)),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, utc("2024-11-02 13:00").timestamp()))
    zone_args = ["--zones", tmp_path / "zones.csv"]
    feed_args = [
        "--documents",
        tmp_path / "documents",
        "--sightings",
        tmp_path / "exports",
    ]

    assert run(
        "cycle", *feed_args, "--station-files", tmp_path / "stations", *zone_args
    ) == (0, "scored:2024-11-03\n")
    exit_code, output = run("score", "--day", "2024-11-03", *zone_args)
    assert (
        exit_code == 0
        and "|A|0-6h|3.0|NULL|" in output
        and "|A|6-24h|NULL|10.0|" in output
    )
    assert run("score", "--day", "2024-11-04", *zone_args)[0] == 1
    assert (
        "|A|1|2024-11-0304:00:00|2|61.0|"
        in run("drift", "--valid", "2024-11-03T06:00:00Z")[1]
    )
    assert (
        "|vendor|18.0|50.0|60.0|-10.0|"
        in run("drilldown", "--zone", "A", "--day", "2024-11-03")[1]
    )
    query = "SELECT count(*) FROM scores WHERE zone = :zone"
    assert "|2|" in run("sql", "--text", query, "--parameters", "zone=A")[1]
    assert run("freshness", *zone_args)[0] == 1
    assert run("unused")[1].count("asos_date=2024-11-03") == 2
    assert "asos_date" not in run("unused", "--retention-hours", 1)[1]

    (tmp_path / "documents/location=A/date=2024-11-03/snapshot_050000Z.xml").write_text(
        "<dwml>"
    )
    assert run(
        "cycle", *feed_args, "--station-files", tmp_path / "stations", *zone_args
    ) == (1, "scored:2024-11-03\n")
    assert run("ingest", *feed_args[:2], *zone_args, "--dates", "2024-11-04")[0] == 0

    assert run("record", *feed_args[:2])[0] == run("refresh")[0] == 0
    assert (tmp_path / "documents/manifest/date=2024-11-03").is_dir()
    exit_code, output = run(
        "replacement-feed", *zone_args, "--output", tmp_path / "feed"
    )
    assert exit_code == 1 and "|2024-11-03|A|1|" in output
    exit_code, output = run("publish", "--output", tmp_path / "copy")
    assert exit_code == 0 and "daily_scores:2rows" in output
    assert run("publish", "--output", tmp_path / "copy")[0] == 2


def test_every_report_runs_on_adopted_tables(run, awkward):
    table_names = ("forecast_hourly", "observed_hourly", "daily_scores")
    assert (
        run(
            "init",
            "--adopt",
            *(f"{name}={awkward}/{name}.parquet" for name in table_names),
        )[0]
        == 0
    )
    assert (
        run("score", "--day", "2024-10-27", "--zones", f"{awkward}/zones.parquet")[0]
        == 0
    )
    run(
        "ingest",
        "--documents",
        f"{awkward}/forecast_documents.parquet",
        "--zones",
        f"{awkward}/zones.parquet",
    )
    for report in cli.REPORTS:
        exit_code, output = run("show", "--report", report)
        assert exit_code == 0 and output.count("\n") > 6, report
    assert "|position|zone|mae_7d|days|" in run("ranking", "--today", "2024-10-26")[1]


def test_jobs_run_sequentially_on_empty_warehouse(run, awkward, tmp_path):
    def build_table_args(option, name):
        return [f"--{option}", f"{awkward}/{name}.parquet"]

    zone_args = build_table_args("zones", "zones")
    station_args = build_table_args("station-files", "station_files")
    document_args = build_table_args("documents", "forecast_documents")
    delivery_args = build_table_args("deliveries", "vendor_deliveries")
    (tmp_path / "archive" / "9").mkdir(parents=True)
    (tmp_path / "archive" / "9" / "2024-10-26.csv").write_bytes(
        make.vendor_csv(("10/26/2024", 20, 10, 1, 4))
    )
    steps = [
        (["check-zones", *zone_args], 0, "bad_coordinates"),
        (["import-history", *build_table_args("folder", "forecast_hourly")], 0, ""),
        (["import-captures", "--folder", tmp_path / "archive"], 0, ""),
        (["ingest", *document_args, *zone_args], 1, "1alreadystored"),
        (
            [
                "ingest-location",
                *document_args,
                "--name",
                "NOWHERE",
                "--lat",
                1,
                "--lon",
                2,
            ],
            1,
            "1documentsok",
        ),
        (["capture", *build_table_args("sightings", "vendor_files")], 0, "replaced"),
        (["mail", *delivery_args], 0, ""),
        (["truth", *station_args, *zone_args, "--dates", "2024-10-27"], 1, ""),
        (
            [
                "backfill",
                *station_args,
                *zone_args,
                "--start",
                "2024-10-26",
                "--end",
                "2024-10-26",
            ],
            0,
            "|built|scored|",
        ),
        (["recover", *delivery_args, *zone_args], 0, "n_recovered"),
        (["rescore", *zone_args, "--edges", 0, 24, 168], 0, ""),
        (["retire", *zone_args], 0, "|NOWHERE|"),
        (["compact"], 0, "n_files"),
        (["export", "--output", tmp_path / "dashboard"], 0, "dashboard/build="),
        (
            ["fetch", "--export", tmp_path / "dashboard", "--names", "ZHUB0", "absent"],
            1,
            '{"zone":"ZHUB0","part":1,',
        ),
        (["reconcile"], 0, "|2024-10-26|"),
        (["silences"], 0, "silent_min"),
        (["weekly", "--output", tmp_path / "weekly"], 0, "weekly/build="),
    ]
    for args, expected_code, expected_text in steps:
        exit_code, output = run(*args)
        assert exit_code == expected_code and expected_text in output, args[0]


def test_stream_ingests_only_new_documents(run, tmp_path, awkward):
    partition_dir = tmp_path / "documents" / "location=ZHUB0" / "date=2024-11-03"
    partition_dir.mkdir(parents=True)
    for hour in (4, 5):
        (partition_dir / f"snapshot_0{hour}0000Z.xml").write_text(VALID_XML)
        input_args = [
            "--inputs",
            tmp_path / "documents",
            "--zones",
            f"{awkward}/zones.parquet",
        ]
        assert (
            run("stream", "--job", "ingest", *input_args, "--expire-after-hours", 0)[0]
            == 0
        )
    assert run("show", "--report", "snapshots")[1].count("|ZHUB0|4|") == 2


def test_long_tables_are_printed_or_written_in_full(run, awkward, tmp_path):
    input_args = [
        "--zones",
        f"{awkward}/zones.parquet",
        "--station-files",
        f"{awkward}/station_files.parquet",
    ]
    backfill_args = [
        "backfill",
        *input_args,
        "--start",
        "2024-03-01",
        "--end",
        "2024-11-12",
    ]
    run(*backfill_args, "--output", tmp_path / "report")
    assert len(set(pq.read_table(tmp_path / "report")["asos_date"])) == 257
    assert run(*backfill_args, "--dry-run")[1].count("\n|2024-") == 257

    sql_args = ["sql", "--text", "SELECT id, NULL AS id FROM range(2500)"]
    assert run(*sql_args)[1].count("|NULL|") == 2500
    truncated_output = run("--max-rows", 3, *sql_args)[1]
    assert (
        truncated_output.count("|NULL|") == 3
        and "onlythefirst3rows" in truncated_output
    )
    run(
        "sql",
        "--text",
        "SELECT id FROM range(0, 300, 1, 1)",
        "--output",
        tmp_path / "answer.csv",
    )
    assert [
        len(file.read_text().split())
        for file in (tmp_path / "answer.csv").glob("*.csv")
    ] == [301]


def test_reports_use_new_buckets_after_rescore(run, awkward):
    run(
        "init",
        "--adopt",
        *(f"{name}={awkward}/{name}.parquet" for name in ADOPTABLE_TABLES),
    )
    run("rescore", "--zones", f"{awkward}/zones.parquet", "--edges", 0, 12, 36, 168)
    assert "|ZHUB0|" in run("show", "--report", "head-to-head")[1]
    assert "|ZHUB0|" in run("ranking", "--today", "2024-10-27", "--bucket", "0-12h")[1]
    summary = run("show", "--report", "summary", "--bucket", "0-12h")[1]
    assert "|0-12h|" in summary and "|12-36h|" not in summary
    exit_code, message = run("show", "--report", "head-to-head", "--bucket", "24-48h")
    assert exit_code == 2 and "0-12h,12-36h,36-168h" in message


def test_invalid_arguments_exit_with_code_2(run, awkward):
    zone_args = ["--zones", f"{awkward}/zones.parquet"]
    station_args = ["--station-files", f"{awkward}/station_files.parquet"]
    assert (
        run(
            "backfill",
            "--start",
            "2024-02-02",
            "--end",
            "2024-02-01",
            *zone_args,
            *station_args,
        )[0]
        == 2
    )
    assert run("stream", "--job", "errors", "--inputs", "one")[0] == 2
    with pytest.raises(SystemExit, match="2"):
        run("score", "--day", "2024-02-30", *zone_args)
