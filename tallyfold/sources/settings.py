"""Read the two user-maintained JSON or YAML settings files: header mappings and recode rules.

Values are read verbatim as strings, so the code 0123 stays '0123' and the name NO stays 'NO'.
"""

import json

from pyspark.sql import SparkSession

from tallyfold.schema import DIMENSIONS, MEASURES, RECODED_COLUMNS
from tallyfold.sources.filesystem import Location

SETTINGS_EXTENSIONS = (".json", ".yml", ".yaml")

# Header file sections: header mappings, columns to read as strings, and month numbers (unused by any job).
_SPELLINGS = "Nombres_Columnas"
_TYPES = "Tipado"
_MONTHS = "Num_mes"
_TEXT_TYPES = ("str", "string", "object")


class InvalidSettingsError(ValueError):
    """Raised when a settings file cannot be read, parsed or validated."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"{path}: {reason}")


def _parse_yaml(path: str, text: str) -> object:
    try:
        import yaml
    except ImportError as error:
        raise InvalidSettingsError(
            path, "reading it needs PyYAML; install that, or give the file as JSON"
        ) from error

    class TextLoader(yaml.SafeLoader):
        """YAML loader that preserves nulls and reads all other scalars as strings."""

    for tag in ("bool", "float", "int", "timestamp", "value"):
        TextLoader.add_constructor(
            f"tag:yaml.org,2002:{tag}", TextLoader.construct_scalar
        )
    try:
        return yaml.load(text, TextLoader)
    except yaml.YAMLError as error:
        raise InvalidSettingsError(path, f"not valid YAML: {error}") from error


def _read(spark: SparkSession, path: str) -> dict:
    file = Location(spark, path)
    if not file.exists():
        raise InvalidSettingsError(path, "there is no such file")
    try:
        text = file.read_text().removeprefix("\N{BYTE ORDER MARK}")
        is_json = path.endswith(".json")
        content = (
            json.loads(text, parse_int=str, parse_float=str)
            if is_json
            else _parse_yaml(path, text)
        )
    except (UnicodeDecodeError, json.JSONDecodeError) as error:
        raise InvalidSettingsError(path, str(error)) from error
    return _validate_mapping(path, "the file", content, object)


def _validate_mapping(
    path: str, description: str, content: object, value_type: type
) -> dict:
    if not isinstance(content, dict | None):
        raise InvalidSettingsError(path, f"{description} must map names to values")
    for key, value in (content or {}).items():
        if not isinstance(key, str) or not isinstance(value, value_type):
            raise InvalidSettingsError(
                path,
                f"{description} must map text to text, which the entry {key!r} does not",
            )
    return content or {}


def _validate_column_name(
    path: str, name: str, allowed_columns: tuple[str, ...]
) -> str:
    if name.lower() not in allowed_columns:
        raise InvalidSettingsError(
            path, f"{name!r} is not one of the columns {', '.join(allowed_columns)}"
        )
    return name.lower()


def read_rules(spark: SparkSession, path: str) -> dict[str, dict[str, str | None]]:
    """Read recode rules of the form ``{column: {old: new}}``. Column names are case-insensitive."""
    rules = {}
    for name, replacements in _read(spark, path).items():
        rules.setdefault(_validate_column_name(path, name, RECODED_COLUMNS), {}).update(
            _validate_mapping(path, f"section {name}", replacements, str | None)
        )
    return rules


def read_headers(spark: SparkSession, path: str) -> dict[str, str]:
    """Read a ``{header: column}`` mapping from the top level or the ``Nombres_Columnas`` section."""
    content = _read(spark, path)
    if _SPELLINGS in content:
        if unknown_sections := sorted(content.keys() - {_SPELLINGS, _TYPES, _MONTHS}):
            raise InvalidSettingsError(
                path, f"the section {unknown_sections[0]} is unknown"
            )
        for name, dtype in _validate_mapping(
            path, f"section {_TYPES}", content.get(_TYPES), str
        ).items():
            if name.lower() not in DIMENSIONS or dtype not in _TEXT_TYPES:
                raise InvalidSettingsError(
                    path,
                    f"{name} cannot be {dtype}: dimensions are text and measures are numbers",
                )
        content = content[_SPELLINGS]
    header_mapping = _validate_mapping(path, "the list of headers", content, str)
    return {
        header: _validate_column_name(path, name, (*DIMENSIONS, *MEASURES))
        for header, name in header_mapping.items()
    }
