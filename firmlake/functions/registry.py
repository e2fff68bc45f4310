"""Registry code values and column expressions for parsing and validating registry fields."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.dates import parse_registry_date
from firmlake.functions.text import null_unless_matches, is_digits

# Components of an establishment's CNPJ (registration number) and their lengths in digits.
CNPJ_PART_LENGTHS = {"cnpj_basico": 8, "cnpj_ordem": 4, "cnpj_dv": 2}

# Values of situacao_cadastral.
VOID = "01"
ACTIVE = "02"
SUSPENDED = "03"
UNFIT = "04"
CLOSED = "08"
STATUSES = (VOID, ACTIVE, SUSPENDED, UNFIT, CLOSED)

# Values of identificador.
HEAD_OFFICE, BRANCH = "1", "2"

# Values of cod_identificador_socio.
COMPANY_PARTNER = "1"
PERSON_PARTNER = "2"
FOREIGN_PARTNER = "3"

# The natureza_juridica code for a sole trader.
SOLE_TRADER = "2135"

# Placeholder the registry uses when a person's document number is unknown.
PLACEHOLDER_DOCUMENT = "***000000**"


def has_status(status: str) -> Column:
    """Check whether an establishment has the given registry status."""
    return F.col("situacao_cadastral") == status


def is_active() -> Column:
    """Check whether an establishment is active."""
    return has_status(ACTIVE)


def is_head_office() -> Column:
    """Check whether an establishment is flagged as its company's head office."""
    return F.col("identificador") == HEAD_OFFICE


def is_branch() -> Column:
    """Check whether an establishment is flagged as a branch."""
    return F.col("identificador") == BRANCH


def is_partner_kind(kind: str) -> Column:
    """Check whether a partner is of the given kind."""
    return F.col("cod_identificador_socio") == kind


def opening_date() -> Column:
    """Return an establishment's opening date, or null if malformed."""
    return parse_registry_date("dt_inicio_atividade")


def status_date() -> Column:
    """Return the effective date of an establishment's status, or null if malformed."""
    return parse_registry_date("dt_situacao_cadastral")


def closing_date() -> Column:
    """Return an establishment's closing date, or null if its status is not closed."""
    return F.when(has_status(CLOSED), status_date())


def full_cnpj() -> Column:
    """Return an establishment's full CNPJ, or null if any of its three components is null."""
    return F.concat(*CNPJ_PART_LENGTHS)


def has_valid_cnpj() -> Column:
    """Check whether an establishment's CNPJ is well-formed and both modulo-11 check digits are correct."""
    well_formed = reduce(
        and_, (is_digits(part, length) for part, length in CNPJ_PART_LENGTHS.items())
    )
    digits = [
        f"substring({part}, {i + 1}, 1)"
        for part, length in CNPJ_PART_LENGTHS.items()
        for i in range(length)
    ]

    def is_valid_check_digit(position: int) -> Column:
        weights = {
            digit: i % 8 + 2 for i, digit in enumerate(reversed(digits[:position]))
        }
        ascii_sum = " + ".join(
            f"ascii({digit}) * {weight}" for digit, weight in weights.items()
        )
        weighted_sum = f"{ascii_sum} - ascii('0') * {sum(weights.values())}"
        # The check digit is 0 for remainders 0 and 1, and 11 minus the remainder otherwise.
        return F.expr(
            f"ascii({digits[position]}) - ascii('0') = ({weighted_sum}) * 10 % 11 % 10"
        )

    return well_formed & is_valid_check_digit(-2) & is_valid_check_digit(-1)


def main_activity() -> Column:
    """Return the main activity code, or null if malformed."""
    return null_unless_matches("cod_cnae_fiscal_principal", "[0-9]{7}")


def division() -> Column:
    """Return the economic sector: the first two digits of a well-formed main activity code."""
    return F.substring(main_activity(), 1, 2)


def secondary_activities() -> Column:
    """Extract the well-formed codes from the comma-separated secondary activities, ignoring surrounding spaces."""
    raw_codes = F.coalesce("cod_cnae_fiscal_secundaria", F.lit(""))
    return F.regexp_extract_all(raw_codes, F.lit(r"(?:\A|,) *([0-9]{7}) *(?=,|\z)"), 1)


def all_activities() -> Column:
    """Return the main activity code (null if malformed) followed by the secondary codes, with spaces trimmed."""
    main_code = null_unless_matches(F.trim("cod_cnae_fiscal_principal"), "[0-9]{7}")
    return F.concat(F.array(main_code), secondary_activities())


def capital_amount() -> Column:
    """Parse the declared capital, such as ``15000,00``, as a decimal. Returns null if malformed."""
    amount_str = null_unless_matches("capital_social", "[0-9]{1,16}(?:,[0-9]{2})?")
    return F.replace(amount_str, F.lit(","), F.lit(".")).cast("decimal(18,2)")


def email_address() -> Column:
    """Return an establishment's trimmed, lowercased email address, or null if it has no ``@``."""
    return F.when(
        F.col("correio_eletronico").contains("@"), F.lower(F.trim("correio_eletronico"))
    )


def phone_number(line: int) -> Column:
    """Return phone number 1 or 2 with its area code, or null if malformed or an all-zero placeholder."""
    area_col = f"ddd_{line}"
    number_col = f"telefone_{line}"
    return F.concat(
        null_unless_matches(area_col, "[0-9]{2}"),
        null_unless_matches(number_col, r"(?!0+\z)[0-9]{8,9}"),
    )


def contacts() -> Column:
    """Return the email and both phone numbers as an array of (``kind``, ``contact``), with invalid contacts null."""
    channels = [
        ("email", email_address()),
        ("phone", phone_number(1)),
        ("phone", phone_number(2)),
    ]
    return F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), value.alias("contact"))
            for kind, value in channels
        )
    )
