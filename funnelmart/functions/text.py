"""Helpers for parsing ids and names from manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from funnelmart.functions.logic import ColumnOrName, all_not_null, as_column


def extract_first_digits(text: ColumnOrName) -> Column:
    """Extract the first sequence of digits 0-9, or null if there is none."""
    return nullif(regexp_extract(text, "[0-9]+", 0), lit(""))


def extract_link_id(url: ColumnOrName) -> Column:
    """Extract a URL's first digit sequence as an id; null if absent or it overflows 64 bits."""
    return extract_first_digits(url).try_cast("long")


def extract_path_id(url: ColumnOrName) -> Column:
    """Apply ``extract_link_id`` after stripping the URL's host, which may also contain digits."""
    return extract_link_id(regexp_replace(url, "^[^/]*//[^/]*", ""))


def parse_int_strict(text: ColumnOrName, field_name: str) -> Column:
    """Parse ``text`` as a long. Invalid non-null values fail the job regardless of ANSI mode."""
    column = as_column(text)
    parse_error = raise_error(concat(lit(f"{field_name} is not an integer: "), column))
    return when(column.isNotNull(), coalesce(column.try_cast("long"), parse_error))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return nullif(lower(trim(name)), lit(""))


def concat_ws_strict(separator: str, *cols: ColumnOrName) -> Column:
    """Concatenate ``cols`` with ``separator``, returning null if any is null."""
    return when(all_not_null(*cols), concat_ws(separator, *cols))
