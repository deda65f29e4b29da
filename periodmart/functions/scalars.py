"""Column expressions used by the detail, dimension and export jobs.

Each function returns a ``Column`` built only from Spark's built-in functions, so
it stays inside whole-stage code generation. Business constants are keyword
arguments whose defaults are the warehouse's own values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard package prices: an order carrying one of these keeps its own price.
STANDARD_PRICES = (30, 58, 128, 238, 518)
# Price used when neither the order nor the item list gives one.
DEFAULT_PRICE = 30
# Defaults for a business without an industry tag.
DEFAULT_INDUSTRY_TYPE = "Z"
DEFAULT_INDUSTRY_NAME = "【Z】其他"
# Partner code of trial-edition orders, and the name length from which a partner
# name is treated as free text and dropped.
TRIAL_PARTNER_CODE = "ht"
PARTNER_NAME_LIMIT = 20
# Floor used when ranking orders that have no completion time.
MISSING_TIME_FLOOR = "1970-01-01 00:00:01"
# End date of an open type-2 version.
OPEN_END = "9999-12-31"

TIME_COLUMNS = ("create_time", "update_time", "recept_time", "construct_time",
                "audit_time", "complete_time")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ne_value(c, value) -> Column:
    """``c <> value`` under SQL rules: NULL never passes."""
    return _col(c) != F.lit(value)


def version_flag(edition) -> Column:
    """0 for the trial edition (0), otherwise 1, also when the edition is NULL."""
    return F.when(_col(edition) == 0, F.lit(0)).otherwise(F.lit(1))


def partner_code(edition, name, trial_code: str = TRIAL_PARTNER_CODE,
                 limit: int = PARTNER_NAME_LIMIT) -> Column:
    """Sales partner code: the trial code for edition 0, '' for over-long names,
    else the lower-cased name (NULL stays NULL)."""
    name = _col(name)
    return (F.when(_col(edition) == 0, F.lit(trial_code))
            .when(F.length(name) >= limit, F.lit(""))
            .otherwise(F.lower(name)))


def with_default(c, value) -> Column:
    """Replace NULL by a constant; '' is a value and stays."""
    return F.coalesce(_col(c), F.lit(value))


def category_letter(code, default: str = DEFAULT_INDUSTRY_TYPE) -> Column:
    """The leading ASCII capital letter of a code, else the default letter."""
    letter = F.regexp_extract(_col(code), r"^[A-Z]", 0)
    return F.coalesce(F.nullif(letter, F.lit("")), F.lit(default))


def resolve_price(order_price, list_price, standard=STANDARD_PRICES,
                  default: int = DEFAULT_PRICE) -> Column:
    """The order's own price when it is a standard price, else the list price,
    else the default price."""
    order_price = _col(order_price)
    return (F.when(order_price.isin(*standard), order_price)
            .otherwise(F.coalesce(_col(list_price), F.lit(default))))


def package_label(price) -> Column:
    """Price as text with exactly one leading '0' below 100 (5 -> '05', 1280 -> '1280')."""
    price = _col(price)
    text = price.cast("string")
    return F.when(price < 100, F.concat(F.lit("0"), text)).otherwise(text)


def hyphen_count(code) -> Column:
    code = _col(code)
    return F.length(code) - F.length(F.regexp_replace(code, "-", ""))


def pad_item_code(code) -> Column:
    """Pad an item code to four hyphen-separated levels: one hyphen gains '-1-1',
    two gain '-1', anything else (NULL included) is unchanged."""
    code = _col(code)
    n = hyphen_count(code)
    return (F.when(n == 1, F.concat(code, F.lit("-1-1")))
            .when(n == 2, F.concat(code, F.lit("-1")))
            .otherwise(code))


def last_activity(*cols) -> Column:
    """Row-wise greatest of the given timestamps, skipping NULLs."""
    cols = cols or TIME_COLUMNS
    return F.greatest(*[_col(c) for c in cols])


def whole_seconds(c, default: str = MISSING_TIME_FLOOR) -> Column:
    """A timestamp without time zone truncated to whole seconds; a NULL counts as
    the floor time. Built from its fields, so the session time zone plays no part."""
    ts = _col(c)
    truncated = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                     F.hour(ts), F.minute(ts), F.second(ts))
    return F.coalesce(truncated, F.lit(default).cast("timestamp_ntz"))


def open_end_date() -> Column:
    """The end date of an open type-2 version."""
    return F.lit(OPEN_END).cast("date")


def typed_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def clean_export_field(c, remove: str = "\n\r\x01") -> Column:
    """Drop line breaks and field separators from a text value before export."""
    return F.translate(_col(c), remove, "")
