"""Column name quoting for SQL expressions."""


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and symbols in raw headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"
