import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.functions.months import month_number
from tallyfold.functions.text import (
    ascii_fold,
    clean_text,
    stringify,
    strip_punctuation,
)
from tests.builders import cleaned

CLEANING_CASES = {
    "Bogotá D.C.": "Bogota DC",
    "Compañía": "Compania",
    "A & B S.A.S.": "A  B SAS",
    "  Té  ": "  Te  ",
    "ﬁno ½": "fino 12",
    "Nº 5™": "No 5TM",
    "Straße Øre": "Strae re",
    "O´Neil": "O Neil",
    "a\tb": "a\tb",
    "a_b": "ab",
    "-12.5": "125",
    "東京": "",
    "": "",
    None: "nan",
}


def apply_to_texts(spark, transform, texts):
    df = spark.createDataFrame(
        list(enumerate(texts)), "place int, text string"
    ).coalesce(1)
    return [
        value for _, value in sorted(df.select("place", transform("text")).collect())
    ]


def test_clean_text_matches_expected_values(spark):
    assert apply_to_texts(spark, clean_text, CLEANING_CASES) == list(
        CLEANING_CASES.values()
    )


def test_composed_steps_match_clean_text(spark):
    def apply_cleaning_steps(column):
        return strip_punctuation(ascii_fold(stringify(column)))

    assert apply_to_texts(spark, apply_cleaning_steps, CLEANING_CASES) == list(
        CLEANING_CASES.values()
    )


def test_ascii_fold_preserves_punctuation_and_nulls(spark):
    assert apply_to_texts(spark, ascii_fold, ["Ñ.ß-™", None]) == ["N.-TM", None]


def test_clean_text_handles_all_null_column(spark):
    assert apply_to_texts(spark, clean_text, [None, None]) == ["nan", "nan"]


def test_clean_text_handles_all_unicode_characters_in_one_string(spark):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert apply_to_texts(spark, clean_text, [all_chars]) == [cleaned(all_chars)]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=30, max_size=60))
def test_clean_text_is_idempotent(spark, texts):
    assert apply_to_texts(spark, lambda col: clean_text(clean_text(col)), texts) == [
        cleaned(text) for text in texts
    ]


def test_month_number_requires_exact_label_match(spark):
    assert apply_to_texts(
        spark, month_number, ["ENE", "DIC", "Ene", "ENE ", "", None]
    ) == [1, 12, None, None, None, None]
