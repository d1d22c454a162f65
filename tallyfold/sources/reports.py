"""Write small CSV reports for viewing in a spreadsheet."""

from pyspark.sql import Column, DataFrame

from tallyfold.sources.filesystem import Location
from tallyfold.sources.staging import create_temp_folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report: DataFrame, path: str, sort_key: Column) -> DataFrame:
    """Overwrite ``path`` with the report as a single CSV file with a header, and read it back.

    A single task writes the file, so use this only for results of bounded size. The previous report stays
    intact until the new one has been computed, and sibling files are not modified.
    """
    spark = report.sparkSession
    temp_path = f"{create_temp_folder(spark, 'report')}/csv"
    report.repartition(1).sortWithinPartitions(sort_key).write.options(
        **_CSV_OPTIONS
    ).csv(temp_path)
    Location(spark, f"{temp_path}/part-*").only_match().copy_to(Location(spark, path))
    return (
        spark.read.schema(report.schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )
