"""Column expressions for the text values that exported posts and line files carry.

Every helper returns a ``Column`` built from built-in Spark functions, so the work stays
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional fraction (or a
# fraction alone), an optional exponent, spaces allowed around it.
DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# The score filter of the user-year query: a digit anywhere, unanchored on purpose so that
# negative and fractional scores pass.
DIGIT_PATTERN = "[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_digit(c: Column | str) -> Column:
    """True when the text holds a digit 0-9 anywhere; NULL text gives NULL (a filter drops it)."""
    return _col(c).rlike(DIGIT_PATTERN)


def is_decimal_number(c: Column | str) -> Column:
    """True when the whole text reads as a decimal number (spaces allowed around it)."""
    return _col(c).rlike(DECIMAL_NUMBER_PATTERN)


def lenient_double(c: Column | str) -> Column:
    """The text as a double when it is a decimal number, NULL otherwise."""
    c = _col(c)
    return F.when(is_decimal_number(c), c.cast("double"))


def strict_double(c: Column | str, what: str = "value") -> Column:
    """The text as a double; a text that is not a decimal number fails the job.

    The check does not depend on the session's ANSI setting: a non-number raises through
    ``raise_error`` whether or not ``spark.sql.ansi.enabled`` is on.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(is_decimal_number(c), c.cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a number: "), c))
        )
        .cast("double")
    )


def plain_number(number: Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    It has no exponent, plus sign or needless zeros (``3``, ``-2``, ``0.5``); zero of either
    sign is ``0``. NULL, infinities and NaN give NULL.
    """
    size = F.abs(number)
    # The fewest digits that read back: scores have few, so later tries are rare.
    tries = [F.format_string(f"%.{more}e", size) for more in range(17)]
    shortest = F.coalesce(*[F.when(t.try_cast("double") == size, t) for t in tries])
    plain = F.get(F.transform(F.array(shortest), _without_exponent), 0)
    return F.when(number == 0, "0").otherwise(F.concat(F.when(number < 0, "-").otherwise(""), plain))


def _without_exponent(shown: Column) -> Column:
    """A text like ``1.5e-03`` as ``0.0015``."""
    digits = F.replace(F.substring_index(shown, "e", 1), F.lit("."), F.lit(""))
    # How many of the digits stand before the decimal point.
    before = F.substring_index(shown, "e", -1).try_cast("int") + 1
    some = F.greatest(before, F.lit(0))
    whole = F.when(before > 0, F.rpad(F.left(digits, before), before, F.lit("0"))).otherwise("0")
    rest = F.concat(F.repeat(F.lit("0"), some - before), F.substring(digits, some + 1, F.length(digits)))
    return F.when(
        before.isNotNull(), F.concat(whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    )


def split_element(c: Column | str, delimiter: str, index: int) -> Column:
    """Element ``index`` (zero-based) of the text split on a literal delimiter.

    Out-of-range elements are NULL, NULL text stays NULL.
    """
    return F.get(F.split(_col(c), _regex_literal(delimiter), -1), index)


def year_text(c: Column | str) -> Column:
    """The creation year as text: whatever precedes the first '-'.

    With no dash it is the whole text, so 'NA', '' and slash-written dates form years of
    their own; NULL stays NULL. The value is never parsed as a date.
    """
    return F.substring_index(_col(c), "-", 1)


def drop_final_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line (the CR of a CR LF break)."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def strip_quotes_and_crlf(c: Column | str) -> Column:
    """Remove every double quote, then every CR LF pair, in that order."""
    return F.replace(F.replace(_col(c), F.lit('"'), F.lit("")), F.lit("\r\n"), F.lit(""))


def split_fields(c: Column | str, delimiter: str = ",") -> Column:
    """Split a line on every occurrence of a literal delimiter, keeping empty pieces."""
    return F.split(_col(c), _regex_literal(delimiter), -1)


def positional_fields(parts: Column, names: list[str]) -> list[Column]:
    """Name the pieces of an array by position: missing pieces NULL, extra pieces dropped."""
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def normalized_tag(c: Column | str) -> Column:
    """A tag with surrounding white space removed and lower-cased; empty becomes NULL."""
    t = F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", ""))
    return F.when(t != "", t)


def _regex_literal(s: str) -> str:
    """Quote a literal for Spark's regex-based ``split``."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)
