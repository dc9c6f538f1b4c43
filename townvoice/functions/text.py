"""Column expressions that format, clean and tokenize text. Lengths are in code points."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    unix_seconds,
)

_SPACE = r"\p{IsWhite_Space}"
# Enough optional decimal places to represent the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339
# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_LOWERED_TO_ASCII = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_decimal_sql(column: str) -> str:
    fixed_point_sql = f"format_number({column}, '{_FULL_PRECISION_FORMAT}')"
    return f"if(contains(string({column}), 'E'), {fixed_point_sql}, string({column}))"


def render_template(template: str) -> Column:
    """Render a template's ``{column}`` and ``{column:default}`` placeholders for each row.

    Nulls render as the placeholder's default, so the result is never null. ``{column!n}`` formats
    a double with at least one decimal place and no scientific notation, e.g. 4.0 or 0.0004.
    """
    sql_parts = []
    for literal, column, default, conversion in Formatter().parse(template):
        sql_parts.append(_quote_sql_string(literal))
        if column:
            value = (
                _format_decimal_sql(column)
                if conversion == "n"
                else f"string({column})"
            )
            sql_parts.append(f"coalesce({value}, {_quote_sql_string(default)})")
    return expr(f"concat({', '.join(sql_parts)})")


def format_labelled_columns(
    columns: Mapping[str, str], label_sep: str, item_sep: str
) -> Column:
    """Concatenate non-null columns with their labels. All but the last column end in `item_sep`."""
    suffixes = [item_sep] * (len(columns) - 1) + [""]
    items = [
        f"concat({_quote_sql_string(label + label_sep)}, {column}, {_quote_sql_string(suffix)})"
        for (label, column), suffix in zip(columns.items(), suffixes, strict=True)
    ]
    return expr(f"concat_ws('', {', '.join(items)})")


def format_utc(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("SECOND", unix_seconds(column), epoch)
    return utc_timestamp.cast("string")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    # The lookbehind ensures each interior whitespace run is tried once, not once per character.
    return regexp_replace(text, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", "")


def is_blank(column: str) -> Column:
    """Return true if the value is null, empty or only Unicode whitespace."""
    return col(column).isNull() | ~col(column).rlike(f"[^{_SPACE}]")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of ASCII letters and digits. Null yields an empty array."""
    cleaned = coalesce(text, lit(""))
    for letter in _LOWERED_TO_ASCII:
        cleaned = replace(cleaned, lit(letter), lit(" "))
    return regexp_extract_all(lower(cleaned), lit("[a-z0-9]+"), 0)


def excerpt(text: Column | str, width: int, newline: str = " ") -> Column:
    """Truncate text to a single-line preview. An ellipsis is always appended."""
    single_line = replace(text, lit("\n"), lit(newline))
    return concat(substring(single_line, 1, width), lit("..."))
