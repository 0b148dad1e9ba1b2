"""Column expressions that turn raw loan text into typed values.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``
only, so parsing stays inside whole-stage codegen and never leaves the JVM.
Malformed text never raises (ANSI mode is on in Spark 4): it becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values that mean "missing" in the raw files: the default missing-value
# tokens of the pandas CSV reader, compared exactly and case-sensitively.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Integer text: optional sign and ASCII digits, optionally a point followed by
# zeros only, with surrounding white space allowed.
INT_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.0+)?\s*$"
# The same without the all-zero fraction, for strict parsing.
STRICT_INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Money text: optional sign, at most 16 integer digits, optional fraction.
# Exponents, thousands separators and words such as ``inf`` do not match.
MONEY_PATTERN = r"^\s*([+-]?[0-9]{1,16}(?:\.[0-9]+)?)\s*$"

MONEY_TYPE = "decimal(18,2)"

# Genders the client table accepts.
GENDERS = ("M", "F")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or one of ``MISSING_TOKENS``."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The value itself, or NULL when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens by NULL in every string column, in one projection."""
    return df.select(
        [
            null_if_missing(F.col(f"`{f.name}`")).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def safe_int(c: Column | str, strict: bool = False) -> Column:
    """Text to a 32-bit int, or NULL when the text is not an integer in range.

    ``'-90.0'`` parses to -90 unless ``strict`` is set; ``'1.5'``, ``'1e3'`` and
    ``'2147483648'`` are NULL either way.
    """
    text = _col(c)
    pattern = STRICT_INT_PATTERN if strict else INT_PATTERN
    digits = F.regexp_extract(null_if_missing(text), pattern, 1)
    # Text that a plain cast gives back unchanged needs no pattern, which takes far longer.
    whole = text if strict else F.when(F.endswith(text, F.lit(".0")), F.left(text, F.length(text) - 2)).otherwise(text)
    plain = whole.try_cast("int")
    return F.when(plain.cast("string") == whole, plain).otherwise(digits.try_cast("int"))


def safe_money(c: Column | str) -> Column:
    """Text to ``decimal(18,2)``, rounded half away from zero, or NULL."""
    text = _col(c)
    number = F.regexp_extract(null_if_missing(text), MONEY_PATTERN, 1)
    # As for integers; a single decimal comes back with a zero behind it.
    plain = text.try_cast(MONEY_TYPE)
    written = plain.cast("string")
    return F.when((written == text) | (written == F.concat(text, F.lit("0"))), plain).otherwise(number.try_cast(MONEY_TYPE))


def gender_code(c: Column | str) -> Column:
    """``'M'`` or ``'F'`` when the text, without trailing spaces, is that letter in any case."""
    norm = F.upper(F.rtrim(null_if_missing(c)))
    return F.when(norm.isin(*GENDERS), norm)


def default_flag(c: Column | str) -> Column:
    """1 when the target parses to the integer 1, otherwise 0 (NULL and junk included)."""
    return F.when(safe_int(c) == 1, F.lit(1)).otherwise(F.lit(0))


def days_past_due(pay_day: Column | str, due_day: Column | str) -> Column:
    """Paid day minus due day, floored at 0, NULL when either day is NULL.

    The difference is taken in 64 bits so extreme offsets cannot overflow; a
    result beyond the int range is NULL.
    """
    pay_day, due_day = _col(pay_day), _col(due_day)
    diff = pay_day.cast("bigint") - due_day.cast("bigint")
    return (
        F.when(pay_day.isNull() | due_day.isNull(), F.lit(None).cast("int"))
        .when(diff > 0, diff.try_cast("int"))
        .otherwise(F.lit(0))
    )


def finite_or_null(c: Column | str) -> Column:
    """The value as a double, or NULL for NaN and positive or negative infinity."""
    d = _col(c).cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
