"""Source tables of a data folder and the derived inputs shared across jobs."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.columns import clean_text_columns
from tallyfold.plans.load.facts import build_facts, condensed_facts
from tallyfold.plans.load.normalize import normalize_sheets
from tallyfold.sources.folders import read_folder, restore_archive
from tallyfold.sources.staging import create_temp_folder
from tallyfold.sources.stored import StoredTable
from tallyfold.sources.tables import Tables
from tallyfold.sources.workbooks import collect_header_mapping


class PipelineInputs(Tables):
    """Shared pipeline inputs, evaluated lazily unless a method is documented as writing data."""

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize_sheets(self.sheet_rows, self.recode_rules)

    @cached_property
    def lookup(self) -> DataFrame:
        return clean_text_columns(self.outlet_channels)

    @cached_property
    def condensed_facts(self) -> DataFrame:
        return condensed_facts(self.normalized, self.lookup)

    @cached_property
    def headers(self) -> dict[str, str]:
        return collect_header_mapping(self.header_map)

    def store_facts(self) -> StoredTable:
        """Build facts from all sheet rows and write them to a new temporary table."""
        table = StoredTable.temporary(self.spark, "facts")
        table.append(build_facts(self.normalized, self.lookup))
        return table

    def restore_input_folder(self) -> tuple[str, DataFrame]:
        """Write the archived workbooks to a temporary folder and return its path and file register."""
        folder = create_temp_folder(self.spark, "input")
        return folder, restore_archive(self.workbook_files, folder)

    def restored_files(self) -> DataFrame:
        """Write the archived workbooks to a temporary folder and read them back."""
        return read_folder(self.spark, *self.restore_input_folder())

    def restore_lookup_file(self) -> str:
        """Write the lookup workbook to a temporary file and return its path."""
        folder = create_temp_folder(self.spark, "lookup")
        restore_archive(
            self.lookup_workbook.withColumn("file_id", F.lit("lookup")), folder
        )
        return f"{folder}/lookup.xlsx"
