"""Parsing the free-text answers of the entry form, as column expressions.

The form accepts an integer only when its trimmed text is plain ASCII digits:
no sign, point, exponent or other digit scripts. Yes/no answers are read
case-insensitively in Portuguese.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including no-break space, tab and newline.
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"
_ASCII_DIGITS = r"\A[0-9]+\z"

# Accepted yes/no answers, lower-cased: yes, then no.
YES_ANSWERS = ("s", "sim")
NO_ANSWERS = ("n", "nao", "não")

# Menu choices of the sign-up plan question.
PLAN_CHOICES = {"1": "free", "2": "basico", "3": "premium"}


def strip_text(text: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_ascii_int(trimmed: Column) -> Column:
    """The 64-bit integer written in ASCII digits, else NULL (overflow included)."""
    return F.when(trimmed.rlike(_ASCII_DIGITS), trimmed.try_cast("bigint"))


def parse_yes_no(trimmed: Column) -> Column:
    """1 for a yes answer, 0 for a no answer, NULL for anything else."""
    lowered = F.lower(trimmed)
    return F.when(lowered.isin(*YES_ANSWERS), F.lit(1).cast("bigint")).when(
        lowered.isin(*NO_ANSWERS), F.lit(0).cast("bigint")
    )


def plan_from_choice(trimmed: Column) -> Column:
    """The plan name for a menu choice, NULL for any other answer."""
    mapping = F.create_map(*[F.lit(x) for pair in PLAN_CHOICES.items() for x in pair])
    return F.element_at(mapping, trimmed)


def sorted_names(*flags: tuple[str, Column]) -> Column:
    """Sorted array of the names whose flag is true; empty when none is."""
    tagged = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.array_sort(F.array_compact(tagged))
