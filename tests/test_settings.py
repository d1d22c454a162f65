"""Tests for reading settings files. The invalid files are synthetic."""

import pytest

from tallyfold.sources.settings import InvalidSettingsError, read_headers, read_rules


@pytest.fixture
def file_of(tmp_path):
    def write(text: str, name: str = "settings.yml") -> str:
        (tmp_path / name).write_text(text, encoding="utf-8")
        return str(tmp_path / name)

    return write


def test_read_rules_preserves_literal_values_and_nulls(spark, file_of):
    text = "NIF:\n  0123: 0456\n  1_0: 1.50\n  12:30: 2024-01-01\n  7: ~\n  8:\n"
    text += "Nom_Cliente:\n  NO: 'null'\nCOD_CLIENTE:\n"
    assert read_rules(spark, file_of(text)) == {
        "nif": {
            "0123": "0456",
            "1_0": "1.50",
            "12:30": "2024-01-01",
            "7": None,
            "8": None,
        },
        "nom_cliente": {"NO": "null"},
        "cod_cliente": {},
    }
    assert read_rules(spark, file_of('{"nif": {"1": 2.50}}', "rules.json")) == {
        "nif": {"1": "2.50"}
    }


def test_read_headers_accepts_top_level_or_nested_mapping(spark, file_of):
    nested_yaml = "Nombres_Columnas:\n  Nº fiscal : NIF\nNum_mes:\n  ENE : 1\nTipado:\n  NIF : str\n"
    for text in (nested_yaml, "Nº fiscal: nif"):
        assert read_headers(spark, file_of(text)) == {"Nº fiscal": "nif"}


@pytest.mark.parametrize(
    ("read", "text", "fault"),
    [
        (read_rules, "- 1\n- 2", "must map"),
        (read_rules, "NIF: [1", "not valid YAML"),
        (read_rules, "NIF:\n  1: [2]", "section NIF .* entry '1'"),
        (read_rules, "MARCA:\n  a: b", "'MARCA' is not one of"),
        (read_headers, "Columnas:\n  Nit: NIF", "entry 'Columnas'"),
        (read_headers, "Nit: NIT", "'NIT' is not one of"),
        (read_headers, "Nombres_Columnas:\nTipos:", "section Tipos is unknown"),
        (read_headers, "Nombres_Columnas:\nTipado:\n  NIF: int", "NIF cannot be int"),
    ],
)
def test_invalid_settings_raise_error_with_file_name(spark, file_of, read, text, fault):
    with pytest.raises(InvalidSettingsError, match=f"settings.yml: .*{fault}"):
        read(spark, file_of(text))
