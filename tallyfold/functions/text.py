"""Text cleaning that normalises spelling variants of a label.

Spark has no Unicode normalisation, so that step is an Arrow UDF. Labels have low cardinality, and the UDF
converts each distinct value only once per batch.
"""

import re
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyfold.schema import MISSING_TEXT

WHITESPACE = r"\x09-\x0D\x1C-\x20"
SPECIAL_CHAR_PATTERN = rf"[^A-Za-z0-9{WHITESPACE}]"
_ASCII_PUNCTUATION = bytes(
    code for code in range(128) if re.match(SPECIAL_CHAR_PATTERN, chr(code))
)


def _make_ascii_fold_udf(delete_chars: bytes) -> Callable[..., Column]:
    def fold_text(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        folded = [
            unicodedata.normalize("NFKD", text)
            .encode("ascii", "ignore")
            .translate(None, delete_chars)
            for text in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(folded, values.type).take(encoded.indices)

    return F.arrow_udf(fold_text, StringType())


def stringify(value: Column | str) -> Column:
    """Cast to string, replacing nulls with ``nan`` so that they group and join like any other value."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit(MISSING_TEXT))


def ascii_fold(text: Column | str) -> Column:
    """Apply Unicode NFKD and drop non-ASCII characters: ``ñ`` becomes ``n``, ``™`` becomes ``TM``, ``ß`` is dropped."""
    return _make_ascii_fold_udf(b"")(text)


def strip_punctuation(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and whitespace, without trimming or changing case."""
    return F.regexp_replace(text, f"{SPECIAL_CHAR_PATTERN}+", "")


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace characters that text cleaning preserves."""
    return F.regexp_replace(text, f"[{WHITESPACE}]+", "")


def clean_texts(*texts: Column | str) -> list[Column]:
    """Fold to ASCII, strip punctuation and fill nulls in several text columns.

    Punctuation and accents are removed in a single pass over the distinct values, which is several times
    cheaper than running a regular expression on every row.
    """
    clean_udf = _make_ascii_fold_udf(_ASCII_PUNCTUATION)
    fill_value = F.lit(MISSING_TEXT)
    return [F.coalesce(clean_udf(text), fill_value) for text in texts]


def clean_text(text: Column | str) -> Column:
    """Clean a single text column. The operation is idempotent and never returns null."""
    return clean_texts(text)[0]
