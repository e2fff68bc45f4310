"""Tests for column expressions against hand-computed expected values. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from firmlake.functions import registry
from firmlake.functions.company_size import observed_size_class, official_size_name
from firmlake.functions.dates import parse_page_date, parse_registry_date
from firmlake.functions.files import parent_folder, format_file_size
from firmlake.functions.text import normalize_name, strip_white_space


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against a mapping of input column values to expected results."""

    def assert_expression_results(expression, schema: str, cases: dict) -> None:
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        actual = [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_expression_results


def test_observed_size_class_uses_first_matching_rule(check):
    check(
        observed_size_class(),
        "natureza_juridica string, porte_da_empresa string, opcao_simples string, opcao_mei string",
        {
            ("1015", "1", "S", "S"): "GOV",
            ("3999", "5", "N", None): "SFL",
            ("2135", "5", None, "S"): "MEI",
            ("2135", "1", "S", "s"): "Micro",
            ("2062", "2", "S", "S"): "Micro",
            (None, "3", None, None): "Pequena",
            ("2062", "4", "N", "N"): "Pequena",
            ("2062", "5", "S", "N"): "Pequena",
            ("2062", "5", "N", "N"): "Média e grande",
            ("2062", "5", None, None): "Média e grande",
            ("2062", "5", "", None): "Nao informado",
            ("2062", "01", "S", None): "Nao informado",
            (" 1015", "0", None, None): "Nao informado",
            (None, None, None, None): "Nao informado",
        },
    )


def test_official_size_name_maps_only_three_size_codes(check):
    mapped_cases = {
        "1": "Micro Empresa",
        "3": "Empresa de Pequeno Porte",
        "5": "Demais",
    }
    unmapped_cases = dict.fromkeys(["0", "2", "4", "01", "", None], "Nao Informado")
    check(
        official_size_name(), "porte_da_empresa string", mapped_cases | unmapped_cases
    )


def test_full_cnpj_is_null_when_any_part_is_null(check):
    null_cases = dict.fromkeys(
        [(None, "0001", "81"), ("11222333", None, "81"), ("11222333", "0001", None)]
    )
    cases = {
        ("11222333", "0001", "81"): "11222333000181",
        ("1", "", "2"): "12",
        **null_cases,
    }
    check(
        registry.full_cnpj(),
        "cnpj_basico string, cnpj_ordem string, cnpj_dv string",
        cases,
    )


def test_has_valid_cnpj_validates_both_check_digits(check):
    check(
        registry.has_valid_cnpj(),
        "cnpj_basico string, cnpj_ordem string, cnpj_dv string",
        {
            ("11222333", "0001", "81"): True,
            ("00000000", "0000", "00"): True,
            ("11222333", "0001", "80"): False,
            ("11222333", "0001", "71"): False,
            ("112223330", "001", "81"): False,
            ("11222333", "0001", "81\n"): False,
            ("11222333", "0001", None): None,
        },
    )


def test_date_parsing_requires_exact_format_and_valid_calendar_date(check):
    invalid_dates = [
        "20230229",
        "00000000",
        "0",
        "",
        "2024-02-29",
        "20240229\n",
        "202402290",
        "٢٠٢٤٠٢٢٩",
        None,
    ]
    check(
        parse_registry_date("text"),
        "text string",
        {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )
    invalid_dates = [
        "31/02/2024",
        "5/1/2024",
        "05/01/24",
        "05-01-2024",
        " 05/01/2024",
        None,
    ]
    check(
        parse_page_date("text"),
        "text string",
        {"05/01/2024": date(2024, 1, 5), **dict.fromkeys(invalid_dates)},
    )


def test_capital_amount_parses_decimal_comma(check):
    malformed_cases = dict.fromkeys(["1.000,00", "1,5", "-1", "", "9" * 17])
    valid_cases = {
        "15000,50": Decimal("15000.50"),
        "7": Decimal(7),
        "9" * 16 + ",99": Decimal("9" * 16 + ".99"),
    }
    check(
        registry.capital_amount(),
        "capital_social string",
        valid_cases | malformed_cases,
    )


def test_secondary_activities_drops_malformed_codes(check):
    cases = {
        " 4711301 ,x,47113010,0111301,,4711301": ["4711301", "0111301", "4711301"],
        "": [],
        None: [],
    }
    check(registry.secondary_activities(), "cod_cnae_fiscal_secundaria string", cases)


def test_format_file_size_rounds_half_to_even(check):
    check(
        format_file_size("size"),
        "size long",
        {
            None: "0.00 KiB",
            128: "0.12 KiB",
            384: "0.38 KiB",
            1048575: "1024.00 KiB",
            1048576: "1.00 MiB",
            5_000_000_000: "4768.37 MiB",
        },
    )


def test_parent_folder_returns_second_to_last_path_segment(check):
    cases = {
        "/x//RAW/Socios/": "Socios",
        "/RAW/Socios": "RAW",
        "Socios/": "Socios",
        "a//": "",
        "/": "",
        "a": None,
    }
    check(parent_folder("path"), "path string", cases)


def test_normalize_name_maps_variants_to_canonical_form(check):
    variants = dict.fromkeys(
        ["SÃO JOÃO", " são-joão. ", "São  João", "SAO JOAO"], "SAO JOAO"
    )
    check(
        normalize_name("name"),
        "name string",
        variants | {"Straße 7": "STRASSE 7", "****": "", None: None},
    )


def test_strip_white_space_trims_ascii_and_unicode_whitespace(check):
    check(strip_white_space("text"), "text string", {"\t a b\r\n ": "a b", " ": ""})
