"""The command line: load a folder of workbooks, check it, keep watching it, or query what was loaded."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.recode import RULES_SCHEMA, rules_from_mapping
from tallyfold.plans.load.facts import FACT_VIEW, read_facts
from tallyfold.plans.load.folder import (
    OutputFolder,
    load_and_reconcile,
    quarantine_rejected,
    reconcile_folder,
)
from tallyfold.plans.maintenance.loads import refresh_channels
from tallyfold.schema import STANDARD_HEADERS
from tallyfold.session import build_session
from tallyfold.sources.exports import current_export, export_workbooks
from tallyfold.sources.folders import read_files, read_folder
from tallyfold.sources.settings import (
    SETTINGS_EXTENSIONS,
    InvalidSettingsError,
    read_headers,
    read_rules,
)
from tallyfold.sources.staging import stage, stage_from_files
from tallyfold.sources.stored import StoredTable
from tallyfold.sources.workbooks import (
    RejectedWorkbookError,
    fail_on_rejection,
    scan_lookup,
    validate_workbooks,
)
from tallyfold.streaming.loading import watch_and_load


def _read_rules(spark: SparkSession, path: str | None) -> DataFrame | None:
    if path is None:
        return None
    if path.endswith(SETTINGS_EXTENSIONS):
        return rules_from_mapping(spark, read_rules(spark, path))
    return spark.read.schema(RULES_SCHEMA).parquet(path)


def _load_header_mapping(spark: SparkSession, path: str | None) -> dict[str, str]:
    return {**STANDARD_HEADERS, **(read_headers(spark, path) if path else {})}


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    rules = _read_rules(spark, args.rules)
    headers = _load_header_mapping(spark, args.headers)
    report = load_and_reconcile(
        spark,
        args.input,
        args.lookup,
        rules,
        args.output,
        headers=headers,
        strict=args.strict,
    )
    report.show(truncate=False)


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    reconcile_folder(
        spark,
        args.input,
        args.output,
        headers=_load_header_mapping(spark, args.headers),
    ).show(truncate=False)


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    files = read_folder(spark, args.input)
    validation_results = stage_from_files(
        validate_workbooks(files, _load_header_mapping(spark, args.headers)), "verdicts"
    )
    quarantine_rejected(
        validation_results, StoredTable(spark, f"{args.output}/quarantine")
    )
    validation_results.groupBy("status").count().orderBy("status").show()
    if args.strict:
        fail_on_rejection(validation_results)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    rules = _read_rules(spark, args.rules)
    headers = _load_header_mapping(spark, args.headers)
    lookup = stage(scan_lookup(read_files(spark, args.lookup)), "lookup")
    watch_and_load(
        args.input, lookup, rules, OutputFolder(spark, args.output), headers, args.every
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh_channels(
        OutputFolder(spark, args.output).facts,
        scan_lookup(read_files(spark, args.lookup)),
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    export_dir = f"{args.output}/workbooks"
    files = export_workbooks(
        read_facts(OutputFolder(spark, args.output).facts),
        export_dir,
        "oficina_ventas",
        "tipo_venta",
    )
    print(f"{files.count()} workbooks in {current_export(spark, export_dir)}")


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    output = OutputFolder(spark, args.output)
    read_facts(output.facts, FACT_VIEW)
    output.files.read().distinct().createOrReplaceTempView("files")
    spark.sql(args.query).show(args.show, truncate=False)


_OPTIONS = {
    "--input": {"required": True, "help": "folder of sales workbooks"},
    "--lookup": {
        "required": True,
        "help": "XLSX file that maps outlet types to channels",
    },
    "--output": {"required": True, "help": "folder for the fact table and the reports"},
    "--rules": {
        "help": "recode rules: {column: {old: new}} as JSON or YAML, or a Parquet table"
    },
    "--headers": {"help": "further header spellings: {header: column} as JSON or YAML"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a faulty workbook instead of leaving it out",
    },
    "--every": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "--show": {"type": int, "default": 100, "help": "how many rows to print"},
    "query": {"help": f"a query over the views '{FACT_VIEW}' and 'files'"},
}
_COMMANDS = {
    "load": (
        _run_load,
        "load a whole folder and reconcile",
        "--input --lookup --output --rules --headers --strict",
    ),
    "reconcile": (
        _run_reconcile,
        "compare the stored facts with a folder",
        "--input --output --headers",
    ),
    "validate": (
        _run_validate,
        "say which files cannot be loaded",
        "--input --output --headers --strict",
    ),
    "watch": (
        _run_watch,
        "load only the files not seen before",
        "--input --lookup --output --rules --headers --every",
    ),
    "refresh-channels": (
        _run_refresh,
        "bring stored facts up to a new lookup",
        "--lookup --output",
    ),
    "export": (
        _run_export,
        "write the facts as workbooks, office by office",
        "--output",
    ),
    "sql": (_run_sql, "query what has been loaded", "--output --show query"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code, creating a session if ``spark`` is not provided."""
    parser = argparse.ArgumentParser(prog="tallyfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, help_text, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(spark or build_session(), args)
    except (RejectedWorkbookError, InvalidSettingsError) as error:
        print(f"rejected: {error}", file=sys.stderr)
        return 1
    return 0
