"""Month label parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.schema import MONTHS

_MONTH_NUMBERS = (
    "map("
    + ", ".join(f"'{label}', {number}" for number, label in enumerate(MONTHS, 1))
    + ")"
)


def month_number(label: Column | str) -> Column:
    """Map a month label to its number, from 1 (``ENE``) to 12 (``DIC``). Return null for any other text."""
    return F.try_element_at(F.expr(_MONTH_NUMBERS), label)
