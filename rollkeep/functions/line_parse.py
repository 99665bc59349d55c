"""Expressions that parse line protocol.

A well-formed line is ``measurement[,tag=value]... field=value[,field=value]...[ timestamp]`` with
single spaces, no line breaks, no duplicate keys and every number in range for its type. Since valid
lines contain no line breaks, the parser uses line feed and carriage return as internal delimiters.

Field values are left as raw strings, so a job only pays to cast the ones it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    create_map,
    exists,
    expr,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    str_to_map,
    struct,
    substring_index,
    when,
)

from rollkeep.functions.line_format import UNSIGNED
from rollkeep.functions.values import columns

# Line protocol grammar. Every repeated group is possessive, so matching takes linear time and constant
# stack space for any line length. Character classes stay greedy, which Java runs in a much tighter loop.
_NAME = r"(?:[^\\, =\n\r]+|\\[\\, =]?)++"
_STRING = r'"(?:[^"\\\n\r]+|\\["\\]?)*+"'
_INTEGER = r"-?[0-9]+i"
_UNSIGNED = r"[0-9]+u"
_FLOAT = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_BOOLEAN = r"(?i:true|false|t|f)"
_TAG = f"{_NAME}={_NAME}"
_FIELD = f"{_NAME}=(?>{_STRING}|{_INTEGER}|{_UNSIGNED}|{_FLOAT}|{_BOOLEAN})"
_LINE = rf"\A({_NAME})(?:,({_TAG}(?:,{_TAG})*+))?+ ({_FIELD}(?:,{_FIELD})*+)(?: ([0-9]+))?\z"
_ESCAPE = r"\\([\\, =])"

# Only numbers with at least 19 digits, or a positive exponent of at least 3 digits, can be out of range.
_LONG_NUMBER = r"\r-?(?:[0-9]{19}|[0-9.]+[eE]\+?[0-9]{3})"


def infer_value_type(text: Column) -> Column:
    """Classify a syntactically valid value as 'float', 'integer', 'unsigned', 'boolean' or 'string'."""
    return (
        when(text.endswith("i"), "integer")
        .when(text.endswith("u"), "unsigned")
        .when(text.endswith('"'), "string")
        # Digits and the minus sign sort before letters.
        .when(text < "A", "float")
        .when(text >= "A", "boolean")
    )


def float_value(text: Column) -> Column:
    return when(infer_value_type(text) == "float", text.try_cast("double"))


def whole_value(text: Column) -> Column:
    """Parse a signed or unsigned integer without losing precision."""
    signed = substring_index(text, "i", 1).try_cast("bigint").cast(UNSIGNED)
    unsigned = substring_index(text, "u", 1).try_cast(UNSIGNED)
    return when(text.endswith("i"), signed).when(
        text.endswith("u") & (unsigned < expr(f"{2**64}BD")), unsigned
    )


def bool_value(text: Column) -> Column:
    return when(infer_value_type(text) == "boolean", text.try_cast("boolean"))


def text_value(text: Column) -> Column:
    """Unquote and unescape a string value."""
    return when(text.endswith('"'), regexp_replace(text, r'\A"|"\z|\\([\\"])', "$1"))


def _out_of_range(text: Column) -> Column:
    is_integer = text.endswith("i") | text.endswith("u")
    return when(is_integer, whole_value(text).isNull()).otherwise(
        F.abs(float_value(text)).eqNullSafe(float("inf"))
    )


def _delimit_pairs(pairs: Column, value_pattern: str, unescape_values: bool) -> Column:
    """Delimit pairs with line feeds, separate keys from values with carriage returns, and unescape the keys."""
    delimited = btrim(
        regexp_replace(pairs, f"({_NAME})=({value_pattern}),?", "$1\r$2\n"), lit("\n")
    )
    if unescape_values:
        unescaped = regexp_replace(delimited, _ESCAPE, "$1")
    else:
        unescaped = regexp_replace(delimited, rf"{_ESCAPE}|(\r[^\n]*)", "$1$2")
    # Fast path: most lines have no escapes or quotes, and literal replacement is several times faster.
    replaced = replace(replace(pairs, lit(","), lit("\n")), lit("="), lit("\r"))
    return when(pairs.contains("\\") | pairs.contains('"'), unescaped).when(
        pairs != "", replaced
    )


def _split_sections(df: DataFrame) -> DataFrame:
    """Split each line into measurement, tags, fields and timestamp; ``_fields`` is null on a syntax error."""
    line = col("line")
    sections = when(
        ~line.contains("\n"), split(regexp_replace(line, _LINE, "$1\n$2\n$3\n$4"), "\n")
    )
    name, tags, fields, timestamp = (get("_sections", index) for index in range(4))
    return df.withColumn("_sections", sections).withColumns(
        {
            "measurement": when(
                name.contains("\\"), regexp_replace(name, _ESCAPE, "$1")
            ).otherwise(name),
            "_tags": _delimit_pairs(tags, _NAME, unescape_values=True),
            "_fields": _delimit_pairs(
                fields, f"{_STRING}|[^,]+", unescape_values=False
            ),
            "_stamp": when(timestamp != "", timestamp),
        }
    )


def _validate_sections(df: DataFrame) -> DataFrame:
    """Validate constraints the grammar can't express: numeric ranges and key uniqueness."""
    keys = split(
        regexp_replace(concat_ws("\n", "_tags", "_fields"), r"\r[^\n]*", ""), "\n"
    )
    long_numbers = regexp_extract_all("_fields", lit(rf"(?={_LONG_NUMBER})\r([^\n]*)"))
    well_formed = (
        (~col("_fields").rlike(_LONG_NUMBER) | ~exists(long_numbers, _out_of_range))
        & (isnull("_stamp") | isnotnull("stamp_ns"))
        & (size(array_distinct("_names")) == size("_names"))
    )
    parsed_df = df.withColumns(
        {"_names": keys, "stamp_ns": col("_stamp").try_cast("bigint")}
    )
    return parsed_df.withColumn("_well_formed", well_formed)


def parse_lines(df: DataFrame) -> DataFrame:
    """Parse the ``line`` column and append the components of each point as columns.

    The new columns are ``measurement``, the maps ``tags`` and ``fields``, and ``stamp_ns``, which is
    null if the line has no timestamp. Malformed lines yield null in all four and never raise an error.
    """
    input_cols = columns(df.columns)
    point = when(
        col("_well_formed"),
        array(struct("measurement", "_tags", "_fields", "stamp_ns")),
    )
    # The generator blocks predicate pushdown on the parsed columns; otherwise each downstream
    # filter would parse the line again.
    points_df = _validate_sections(_split_sections(df)).select(
        *input_cols, inline_outer(point)
    )
    tags, fields = (
        str_to_map(pairs, lit("\n"), lit("\r")) for pairs in ("_tags", "_fields")
    )
    tags = coalesce(tags, when(isnotnull("measurement"), create_map()))
    return points_df.select(
        *input_cols,
        "measurement",
        tags.alias("tags"),
        fields.alias("fields"),
        "stamp_ns",
    )
