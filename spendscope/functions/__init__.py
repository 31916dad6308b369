"""Column expressions: parsing, customer enrichment, measures, time keys, words."""

from spendscope.functions.customers import (
    age_from_birthday,
    age_from_buddhist_year,
    age_group,
    age_group_label,
    buddhist_year,
    phone_country_code,
)
from spendscope.functions.measures import (
    exact_mean_rounded,
    fahrenheit_from_tenths,
    money,
    round_half_up,
)
from spendscope.functions.parsing import (
    is_decimal,
    read_date,
    read_day_key,
    read_day_month_year,
    read_decimal,
    read_int,
    read_purchase_date,
)
from spendscope.functions.python import python_column
from spendscope.functions.text import unicode_words, words, words_keep_empty
from spendscope.functions.timekeys import (
    call_time_keys,
    day_of_week,
    hour_key,
    hour_of_day,
    month_key,
    truncate_to_hour,
    utc_date,
)

__all__ = [
    "age_from_birthday",
    "age_from_buddhist_year",
    "age_group",
    "age_group_label",
    "buddhist_year",
    "call_time_keys",
    "day_of_week",
    "exact_mean_rounded",
    "fahrenheit_from_tenths",
    "hour_key",
    "hour_of_day",
    "is_decimal",
    "money",
    "month_key",
    "phone_country_code",
    "python_column",
    "read_date",
    "read_day_key",
    "read_day_month_year",
    "read_decimal",
    "read_int",
    "read_purchase_date",
    "round_half_up",
    "truncate_to_hour",
    "unicode_words",
    "utc_date",
    "words",
    "words_keep_empty",
]
