"""Column expressions that parse the text fields of the campaign feed.

Each parser returns null where the text does not parse, so callers decide
whether a null means "fail the job" or "quarantine the row". All of them are
built-in expressions (regex, split, cast), evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import as_col

# Patterns end with \z: a dollar sign would also match before a final line break.

# Characters that Java-style number parsing trims from both ends: every code
# point up to and including the space.
_EDGE = r"[\x00-\x20]*"

# Accepted number text after '$' and ',' are removed: an optional sign, then a
# decimal with optional fraction and exponent and an optional d/D/f/F suffix,
# or NaN / Infinity spelled exactly so.
COST_NUMBER_PATTERN = (
    r"^" + _EDGE + r"([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN|Infinity))" + _EDGE + r"\z"
)

# A duration token: the text before the first space, a signed decimal integer.
DURATION_TOKEN_PATTERN = r"^[+-]?[0-9]+\z"

# A campaign date: four-digit year, month 1-12 and day 1-31, each of the last
# two with an optional leading zero, and nothing else.
DATE_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])\z"


def parse_cost_usd(text) -> Column:
    """Money text to dollars: drop every '$' and ',', then read a double.

    '$16,174.00' is 16174.0 and '12,50' is 1250.0 (commas are thousands
    separators, never decimal marks). Text that is not a number is null.
    """
    stripped = F.translate(as_col(text), "$,", "")
    number = F.regexp_extract(stripped, COST_NUMBER_PATTERN, 1)
    return F.when(stripped.rlike(COST_NUMBER_PATTERN), number.try_cast("double"))


def parse_duration_days(text) -> Column:
    """The integer before the first space; the unit after it is ignored.

    '30 days' and '30' are 30, '2 weeks' is 2; '30days' and '1.5 days' are null.
    """
    token = F.substring_index(as_col(text), " ", 1)
    return F.when(token.rlike(DURATION_TOKEN_PATTERN), token.try_cast("int"))


def parse_campaign_date(text) -> Column:
    """'yyyy-[m]m-[d]d' to a date; a day past the month's end rolls forward.

    '2021-02-30' is 2021-03-02. Any other shape is null.
    """
    c = as_col(text)
    parts = F.split(c, "-")
    year = parts.getItem(0).try_cast("int")
    month = parts.getItem(1).try_cast("int")
    day = parts.getItem(2).try_cast("int")
    return F.when(c.rlike(DATE_PATTERN), F.date_add(F.make_date(year, month, F.lit(1)), day - 1))
