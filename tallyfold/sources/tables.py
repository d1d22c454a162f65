"""Read the Parquet input tables with explicit schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.columns import require_columns
from tallyfold.operators.recode import RULES_SCHEMA
from tallyfold.schema import CODE_COLUMNS, DIMENSIONS, MEASURES, PRODUCT_CODE_COLUMNS

SHEET_ROWS_SCHEMA = ", ".join(
    [
        "row_id bigint, workbook_id bigint, sheet string, extracted_at timestamp",
        *(
            f"{name} {'bigint' if name in PRODUCT_CODE_COLUMNS else 'string'}"
            for name in DIMENSIONS
        ),
        *(f"{name} double" for name in MEASURES),
    ]
)


@dataclass(frozen=True)
class Tables:
    """The input tables in a data folder, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Raw spreadsheet rows extracted from workbooks."""
        # An explicit schema reads a missing column as nulls, which would silently merge customers.
        require_columns(self.read("sheet_rows"), CODE_COLUMNS)
        return self.read("sheet_rows", SHEET_ROWS_SCHEMA)

    @cached_property
    def workbooks(self) -> DataFrame:
        """The source workbooks of ``sheet_rows``. Rows with the same file name are versions of one file."""
        return self.read(
            "workbooks", "workbook_id bigint, file_name string, received_at timestamp"
        )

    @cached_property
    def workbook_files(self) -> DataFrame:
        """An archive of the input folder, one row per file."""
        return self.read(
            "workbook_files",
            "file_id bigint, file_name string, modified_at timestamp, content binary",
        )

    @cached_property
    def recode_rules(self) -> DataFrame:
        """Replacements for agents' former codes, names and tax ids."""
        return self.read("recode_rules", RULES_SCHEMA)

    @cached_property
    def outlet_channels(self) -> DataFrame:
        """The raw, manually maintained lookup table from outlet type to channel."""
        return self.read(
            "outlet_channels", "tipologia string, canal string, sub_canal string"
        )

    @cached_property
    def lookup_workbook(self) -> DataFrame:
        """A newer version of the lookup table, as a single XLSX file."""
        return self.read("lookup_workbook", "file_name string, content binary")

    @cached_property
    def header_map(self) -> DataFrame:
        """The mapping from raw sheet header to column name and kind."""
        return self.read(
            "header_map", "raw_header string, column_name string, kind string"
        )
