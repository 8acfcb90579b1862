"""Building and taking apart the names of tables, columns and documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    substring,
    substring_index,
    when,
)

_FIELD_NAME_PATTERN = r"(?s)\A\[(?>.*?\]\.\[){2}.*\]\z"


def quote_identifier(name: str) -> str:
    """A column's name as SQL spells it, even if it holds dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """The column with exactly this name."""
    return col(quote_identifier(name))


def format_bracketed_name(*parts: Column | str) -> Column:
    """``[a].[b]``. Brackets inside a part are not doubled."""
    pieces = [piece for part in parts for piece in (lit("].["), part)]
    return concat(lit("["), *pieces[1:], lit("]"))


def format_bracketed_list(names: Column | str) -> Column:
    """``[a], [b]`` from an array of names; null if there are none."""
    listed = concat(lit("["), array_join(names, "], ["), lit("]"))
    return when(size(names) > 0, listed)


def document_file_name(schema: Column | str, table: Column | str) -> Column:
    """``schema.table.json``, the name of a table's document. A null schema counts as empty."""
    return concat(coalesce(schema, lit("")), lit("."), table, lit(".json"))


def is_field_name(name: Column) -> Column:
    """Whether a text is shaped ``[schema].[table].[column]``."""
    return name.rlike(_FIELD_NAME_PATTERN)


def parse_field_name(name: Column) -> dict[str, Column]:
    """The three names in a text that passes ``is_field_name``.

    It is split at the first and the last ``].[``, so dots, pipes and commas in names survive.
    """
    inner = substring(name, 2, length(name) - 2)
    schema = substring_index(inner, "].[", 1)
    column = substring_index(inner, "].[", -1)
    table_length = length(inner) - length(schema) - length(column) - 6
    return {
        "schema_name": schema,
        "table_name": substring(inner, length(schema) + 4, table_length),
        "column_name": column,
    }


def split_identifier(name: Column | str) -> Column:
    """The lower-cased words of a name in snake case, camel case or with spaces."""
    spaced = regexp_replace(name, r"(?<=[\p{Ll}\d])(?=\p{Lu})", " ")
    return array_remove(split(lower(spaced), r"[^\p{L}\d]+"), "")
