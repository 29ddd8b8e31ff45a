"""CLI tests using the file formats that analysts maintain."""

import json
from pathlib import Path

import pytest

from coldledger import presets
from coldledger.cli import main
from coldledger.runtime import scratch_folder, scratch_scope, stage, run_concurrently
from coldledger.sinks.history import HistoryStore
from coldledger.sinks.outputs import Outputs
from coldledger.sinks.staging import Staging
from coldledger.sources.csv_files import read_csv
from tests.helpers import line, make_sheet
from tests.odd_tables import make_workbook


def test_ingests_deliveries_and_corrects_history_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args: str, **options: str) -> None:
        main(
            [*args, *(f"--{name}={tmp_path / path}" for name, path in options.items())]
        )

    def write_reference_data(
        family: str, rate: float, spares: str | None = None
    ) -> None:
        catalog = [
            list(presets.CATALOG_HEADERS),
            ["Danfoss", family, None, "Scroll", None, spares],
        ]
        (tmp_path / "catalog.xlsx").write_bytes(make_sheet(catalog))
        header = ",".join(presets.RATE_HEADERS)
        (tmp_path / "rates.csv").write_text(
            f"{header}\n2025-01-01,{rate}\n2025-01-31,9\n"
        )

    def read_history() -> list:
        history_df = HistoryStore(spark, str(tmp_path / "history")).read()
        return history_df.select("competitor", "models", "total_euro_amount").collect()

    # Synthetic shipment whose exporter name contains a built-in alias.
    (tmp_path / "in box/2025").mkdir(parents=True)
    (tmp_path / "in box/2025/a.xlsx").write_bytes(
        make_workbook([line(foreign_exporter="Danfoss X")])
    )
    paths = {"history": "history", "output": "output"}
    write_reference_data("QD", 1.25)
    run_cli(
        "update", workbooks="in box", rates="rates.csv", catalog="catalog.xlsx", **paths
    )
    assert read_history() == [("Danfoss", "QD", 8000)]
    assert Staging(spark, str(tmp_path / "output/staging")).lines().count() == 1

    write_reference_data("QD120", 2.0)
    run_cli("relabel", catalog="catalog.xlsx", **paths)
    run_cli("restate", rates="rates.csv", **paths)
    assert read_history() == [("Danfoss", "QD120", 5000)]

    run_cli("status", str(tmp_path / "output"))
    current = json.loads(capsys.readouterr().out)["current"]
    assert current.keys() >= {
        "history.csv",
        "report_1_2025",
        "outliers",
        "relabelled",
        "restated",
    }

    run_cli("stream", "workbooks", inbox="in box", output="stream")
    write_reference_data("Q", 2.5)
    run_cli(
        "replay",
        staging="stream/staging",
        rates="rates.csv",
        catalog="catalog.xlsx",
        **paths,
    )
    assert read_history() == [("Danfoss", "Q", 4000)]

    export_path = Outputs(spark, str(tmp_path / "output")).current("history.csv")
    run_cli("takeover", export_path, history="inherited", output="output")
    assert HistoryStore(spark, str(tmp_path / "inherited")).read().count() == 1

    write_reference_data("Q", 2.5, spares="QD1")
    run_cli("purge", catalog="catalog.xlsx", **paths)
    assert read_history() == []


def test_scratch_scope_cleans_up_only_its_own_tables_on_failure(spark):
    def stage_table(path: str | None = None) -> Path:
        return Path.from_uri(
            stage(spark.range(3, numPartitions=1), path).inputFiles()[0]
        )

    prior = stage_table()
    with pytest.raises(OSError, match="stopped"), scratch_scope(spark):
        with scratch_scope(spark):
            scoped_files = run_concurrently(spark, stage_table, stage_table)
        output = stage_table(scratch_folder(spark, "output"))
        assert all(map(Path.exists, scoped_files))
        raise OSError("stopped")
    assert not any(map(Path.exists, scoped_files))
    assert (
        prior.exists()
        and output.exists()
        and stage_table().parents[1] == prior.parents[1]
    )


def test_query_command_writes_csv(spark, data, tmp_path):
    folder = data(declarations=[line()])
    output = str(tmp_path / "out")
    main(
        [
            "query",
            "monthly_competitor_value",
            "--data",
            folder,
            "--output",
            output,
            "--csv",
        ]
    )
    df = read_csv(spark, Outputs(spark, output).current("monthly_competitor_value"))
    assert df.collect() == [("2025", "1", "Nordal", "1", "10000", "10000")]


def test_trial_command_reports_match_counts_and_invalid_patterns(spark, data, tmp_path):
    folder = data(declarations=[line()], model_catalog=[])
    output = str(tmp_path / "out")
    main(["trial", "(Q|D)+1", "(", "--data", folder, "--output", output])
    outputs = Outputs(spark, output)
    counts_df = read_csv(spark, outputs.current("trial"))[
        "spares_pattern", "matched_lines"
    ]
    assert sorted(counts_df.collect()) == [("(", "0"), ("(Q|D)+1", "1")]
    assert read_csv(spark, outputs.current("invalid_patterns")).collect() == [
        ("(", "false")
    ]


@pytest.mark.parametrize(
    "command, message",
    [
        ("stream daily-totals --inbox HERE", "needs --rates"),
        ("update --rates HERE --catalog HERE --history HERE", "Give --workbooks"),
        (
            "restate --rates HERE/fx_rates.parquet --history HERE",
            "No history is stored",
        ),
    ],
)
def test_missing_input_exits_with_descriptive_error(spark, data, command, message):
    folder = data()
    with pytest.raises(SystemExit, match=message):
        main(
            [arg.replace("HERE", folder) for arg in f"{command} --output HERE".split()]
        )
