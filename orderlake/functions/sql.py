"""Column expressions as Spark SQL text.

Each cleaning rule has one definition here, as SQL text over a column name.
Projections written with ``selectExpr`` plan a whole list of such
expressions in one call; the Column helpers elsewhere wrap the same text.
"""

from __future__ import annotations

# The only accepted layout of a raw time text: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Decimal numbers, without the suffixes and hexadecimal forms that a cast also takes.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def quote(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def trim_spaces_sql(name: str) -> str:
    """Strip leading and trailing U+0020 spaces only."""
    return f"trim(BOTH ' ' FROM {quote(name)})"


def upper_trimmed_sql(name: str) -> str:
    """Trim U+0020 spaces and upper-case, keeping accents."""
    return f"upper({trim_spaces_sql(name)})"


def parse_timestamp_sql(name: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; anything else to NULL."""
    q = quote(name)
    exact = f"{q} RLIKE '{TIMESTAMP_TEXT_PATTERN}' AND length({q}) = 19"  # $ also matches before a last line break
    return f"CASE WHEN {exact} THEN try_cast({q} AS TIMESTAMP_NTZ) END"


def to_cents_sql(name: str) -> str:
    """A double amount rounded half up to exact cents; too large gives NULL."""
    return f"try_cast({quote(name)} AS DECIMAL(18,2))"


def count_text_to_int_sql(name: str) -> str:
    """Integer text (``'40'``, ``'40.0'``) to int, truncated; junk gives NULL."""
    q = quote(name)
    return f"CASE WHEN trim({q}) RLIKE '{NUMBER_TEXT_PATTERN}' THEN try_cast(try_cast({q} AS DOUBLE) AS INT) END"


def cast_sql(name: str, type_name: str) -> str:
    return f"CAST({quote(name)} AS {type_name})"


def as_(expr: str, alias: str) -> str:
    return f"{expr} AS {quote(alias)}"


def date_key_sql(name: str) -> str:
    """``yyyyMMdd`` as an int (2017-03-05 gives 20170305); NULL stays NULL."""
    q = quote(name)
    return f"CAST(year({q}) * 10000 + month({q}) * 100 + day({q}) AS INT)"


def year_month_sql(name: str) -> str:
    """The ``yyyy-MM`` month label of a date or timestamp."""
    return f"date_format({quote(name)}, 'yyyy-MM')"


def round_half_up_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """``numerator / denominator`` rounded half away from zero as a double, in
    exact integer arithmetic: ``floor((2 |a| 10^d + b) / (2 b)) / 10^d`` with
    the sign of ``a``; NULL when the denominator is zero or NULL.  Both sides
    are SQL expressions over integer counts."""
    a = f"CAST({numerator} AS BIGINT)"
    b = f"CAST({denominator} AS BIGINT)"
    scale = 10**digits
    whole = f"((abs({a}) * {2 * scale} + {b}) div ({b} * 2))"
    return f"CASE WHEN {b} > 0 THEN CAST(sign({a}) * {whole} AS DOUBLE) / {scale} END"


def surrogate_key_sql(name: str) -> str:
    """The first 63 bits of the MD5 of the key text, as a non-negative BIGINT."""
    return f"shiftrightunsigned(CAST(conv(substring(md5(CAST({quote(name)} AS STRING)), 1, 16), 16, -10) AS BIGINT), 1)"
