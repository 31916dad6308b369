"""Column expressions that enrich customer records.

The spend reports rewrite phone numbers to the international form, convert
birthdays to Buddhist-era years and put customers into ten-year age bands.
Each helper is a ``Column -> Column`` function built from Spark built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.functions.parsing import read_day_month_year

# Offset between the Buddhist era and the Gregorian calendar, in years.
BUDDHIST_ERA_OFFSET = 543
# Country calling code that replaces the trunk prefix '0' of a phone number.
COUNTRY_CODE = "66"
# The age band holding age 60 as well as 50 to 59.
TOP_BAND = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_country_code(c: Column | str, code: str = COUNTRY_CODE) -> Column:
    """Replace the first '0' of the text, wherever it is, with ``code``.

    ``0810`` gives ``66810``, ``8105`` gives ``81665`` and text without a zero
    is unchanged.  Splitting into at most two pieces around the first zero and
    joining them with the code does exactly one replacement.
    """
    return F.array_join(F.split(_col(c), "0", 2), code)


def buddhist_year(c: Column | str) -> Column:
    """Year of a ``dd-MM-yyyy`` birthday plus 543; null unless a valid date."""
    return (F.year(read_day_month_year(c)) + F.lit(BUDDHIST_ERA_OFFSET)).cast("int")


def age_from_buddhist_year(c: Column | str, as_of_year: int) -> Column:
    """Calendar-year age: month and day play no part."""
    return (F.lit(as_of_year + BUDDHIST_ERA_OFFSET) - _col(c)).cast("int")


def age_from_birthday(c: Column | str, as_of_year: int) -> Column:
    """``as_of_year`` minus the year of a valid ``dd-MM-yyyy`` birthday."""
    return (F.lit(as_of_year) - F.year(read_day_month_year(c))).cast("int")


def age_group(age: Column | str) -> Column:
    """Decade number of an age, except that 60 joins band 5.

    9 gives 0, 10 and 19 give 1, 59 and 60 give 5, 61 gives 6; null stays null.
    """
    age = _col(age)
    return (
        F.when(age == 60, F.lit(TOP_BAND))
        .otherwise(F.floor(age / F.lit(10)))
        .cast("int")
    )


def age_group_label(group: Column | str) -> Column:
    """``'10 - 19'`` and so on; band 5 is ``'50 - 60'``; null stays null."""
    g = _col(group).cast("long")
    upper = F.when(g == TOP_BAND, F.lit(60)).otherwise(g * 10 + 9)
    return F.concat((g * 10).cast("string"), F.lit(" - "), upper.cast("string"))
