import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfold import cli
from tallyfold.plans.load.folder import OutputFolder
from tests.builders import EXAMPLE_LOOKUP, EXAMPLE_ROWS, EXAMPLE_RULES, purchase
from tests.spreadsheets import HEADERS, lookup_workbook, make_sales_sheets, xlsx


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "first.xlsx").write_bytes(
        xlsx(make_sales_sheets(EXAMPLE_ROWS))
    )
    (tmp_path / "lookup.xlsx").write_bytes(lookup_workbook(EXAMPLE_LOOKUP))

    def run_cli(*args: str, **paths: str) -> int:
        options = [
            part
            for name, path in paths.items()
            for part in (f"--{name}", str(tmp_path / path))
        ]
        return cli.main([*args, *options, "--output", str(tmp_path / "output")], spark)

    return run_cli


def test_load_refresh_and_query(run, tmp_path, capsys):
    rules = "COD_CLIENTE:\n  401: 400\n  '501': '500'\nNOM_CLIENTE:\n  EPSILON SA: EPSILON\n"
    (tmp_path / "rules.yml").write_text(rules)
    assert run("load", input="input", lookup="lookup.xlsx", rules="rules.yml") == 0
    assert (
        "VENTA_NETA_COP,240.0,450.0"
        in (tmp_path / "output" / "reconciliation.csv").read_text()
    )

    (tmp_path / "newer.xlsx").write_bytes(
        lookup_workbook([("Kiosco", "Callejero", "Esquina")])
    )
    assert run("refresh-channels", lookup="newer.xlsx") == 0
    query = "SELECT file_name, count(canal) FROM consolidado JOIN files ON workbook_id = file_id GROUP BY file_name"
    assert run("sql", query) == 0
    assert "|first.xlsx|2" in capsys.readouterr().out
    assert run("export") == 0
    assert len(list((tmp_path / "output" / "workbooks").glob("*/X-*.xlsx"))) == 1


def test_invalid_config_fails_load_before_writing_output(run, tmp_path, capsys):
    (tmp_path / "headers.yml").write_text("Columnas:\n  Nit: NIF\n")
    assert run("load", input="input", lookup="lookup.xlsx", headers="headers.yml") == 1
    assert "headers.yml" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_strict_validation_reports_file_sheet_and_column_until_header_is_mapped(
    run, tmp_path, capsys
):
    sheets = make_sales_sheets(
        [purchase()], ["Nit" if header == "NIF" else header for header in HEADERS]
    )
    (tmp_path / "input" / "second.xlsx").write_bytes(xlsx(sheets))
    assert run("validate", "--strict", input="input") == 1
    assert (
        "second.xlsx: missing_column: sheet 'AC - Calle' lacks the column 'NIF'"
        in capsys.readouterr().err
    )
    (tmp_path / "headers.json").write_text(json.dumps({"Nit": "NIF"}))
    assert run("validate", "--strict", input="input", headers="headers.json") == 0


def test_watch_loads_each_file_once(spark, run, tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps(EXAMPLE_RULES))
    assert run("watch", input="input", lookup="lookup.xlsx", rules="rules.json") == 0
    (tmp_path / "input" / "empty.xlsx").touch()
    (tmp_path / "input" / "_copy.xlsx").write_bytes(
        (tmp_path / "input" / "first.xlsx").read_bytes()
    )
    (tmp_path / "input" / "cut.xlsx").write_bytes(b"PK")
    assert run("watch", input="input", lookup="lookup.xlsx", rules="rules.json") == 0
    output = OutputFolder(spark, str(tmp_path / "output"))
    assert output.facts.read().count() == 2 * 28
    assert (
        sorted(file.status for file in output.files.read().collect())
        == ["ok"] * 2 + ["unreadable"] * 2
    )

    assert run("reconcile", input="input") == 0
    assert (
        "VENTA_NETA_COP,480.0,900.0"
        in (tmp_path / "output" / "reconciliation.csv").read_text()
    )


def test_running_watch_loads_file_moved_into_input_folder(spark, run, tmp_path):
    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 180
        while not (
            tmp_path / "output" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert (
                time.monotonic() < deadline and not watch_future.done()
            ), watch_future.exception(0)
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(
            run, "watch", "--every", "1 second", input="input", lookup="lookup.xlsx"
        )
        try:
            wait_for_commit(0)
            (tmp_path / "late").write_bytes(
                (tmp_path / "input" / "first.xlsx").read_bytes()
            )
            (tmp_path / "late").rename(tmp_path / "input" / ".late.xlsx")
            wait_for_commit(1)
        finally:
            while not watch_future.done():
                for query in spark.streams.active:
                    query.stop()
    statuses_df = (
        OutputFolder(spark, str(tmp_path / "output"))
        .files.read()
        .select("file_name", "status")
    )
    assert dict(statuses_df.collect()) == {"first.xlsx": "ok", ".late.xlsx": "ok"}
