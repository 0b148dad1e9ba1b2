"""Scalar column functions: null tokens, safe casts and loan-domain rules."""

from lendwise.functions.parsing import (
    GENDERS,
    MISSING_TOKENS,
    MONEY_TYPE,
    days_past_due,
    default_flag,
    finite_or_null,
    gender_code,
    is_missing,
    normalize_nulls,
    null_if_missing,
    safe_int,
    safe_money,
)

__all__ = [
    "GENDERS",
    "MISSING_TOKENS",
    "MONEY_TYPE",
    "days_past_due",
    "default_flag",
    "finite_or_null",
    "gender_code",
    "is_missing",
    "normalize_nulls",
    "null_if_missing",
    "safe_int",
    "safe_money",
]
