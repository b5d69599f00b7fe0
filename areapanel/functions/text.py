"""Text cleaning: name normalisation and code repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits a string into alternating runs of letters (any script) and of
# non-letters, so each letter run can be capitalised on its own.
LETTER_RUNS = r"\p{L}+|\P{L}+"

# The one capital whose lower case is a letter and a mark, which would split a run.
DOTTED = "İ"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest.

    Unlike ``initcap``, which only looks at white space, a new word starts
    after any non-letter: ``o'brien winston-salem`` becomes
    ``O'Brien Winston-Salem``. Letters of any script count, so ``gåris``
    becomes ``Gåris``. Applied twice, it changes nothing: a first letter whose upper case
    isn't a single letter, such as ``ß``, stays as it is. NULL stays NULL.
    """
    capital = lambda letter: F.when(F.upper(letter).rlike(r"^\p{L}\z"), F.upper(letter)).otherwise(letter)
    runs = F.regexp_extract_all(_col(c), F.lit(LETTER_RUNS), 0)
    capitalised = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(capital(F.substring(r, 1, 1)), F.lower(F.translate(F.substring(r, 2, 1 << 30), DOTTED, "i"))),
        ).otherwise(r),
    )
    return F.array_join(capitalised, "")


def first_token(c: Column | str) -> Column:
    """Text before the first comma, untrimmed; the whole text when there is none."""
    return F.substring_index(_col(c), ",", 1)


def after_first_comma(c: Column | str) -> Column:
    """Text after the first comma, trimmed; NULL when there is no comma."""
    c = _col(c)
    pos = F.instr(c, ",")
    return F.when(pos > 0, F.trim(c.substr(pos + 1, F.lit(1 << 30)))).otherwise(
        F.lit(None).cast("string")
    )


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad a code with zeros to ``width`` characters, never truncating."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))
