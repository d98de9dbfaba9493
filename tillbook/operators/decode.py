"""Parse raw messages into typed, validated orders. Supports both streaming and batch DataFrames."""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    explode,
    from_json,
    get,
    json_array_length,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from tillbook.functions import iso_time
from tillbook.functions.amounts import AMOUNT_TYPE, amount
from tillbook.functions.order_rules import CHECKED_FIELDS, rejection
from tillbook.sources.tables import ORDER_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARKER_COLUMN = "payload_mark"

# Default marker, used unless the payload contains this character, either literally or escaped.
_SHORT_MARK, _ESCAPED_SHORT_MARK = "`", r"\u0060"

# Matches the rest of a JSON string after its opening quote. These patterns never backtrack.
STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'

# From the previous match, capture the text up to the next number outside a string, and that number if it is a full value.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"{STRING_TAIL_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
)

# A quote after a word character can only close a string, so a number under such a key is known to be outside any
# string without a full scan. Any other number is in an array or follows a key that ends in a non-word character.
_KEYED_NUMBER_PATTERN = rf'":(?<=\w":)(\s*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
_OTHER_NUMBER_PATTERN = rf':(?<!\w":)\s*+{_NUMBER_PATTERN}\s*+[,}}\]]'

# Matches an unescaped character in a JSON string. Java matches an explicit character list faster than a range.
_UNESCAPED_CHAR_PATTERN = (
    r'[^"\\' + "".join(rf"\x{code:02x}" for code in range(0x20)) + "]"
)
_STRING_PATTERN = rf'"{_UNESCAPED_CHAR_PATTERN}*(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED_CHAR_PATTERN}*)*+"'
_WHITESPACE_PATTERN = r"[ \t\n\r]*"
_SEPARATOR = "\x1f"

_MENTIONED_ID_PATTERN = r'event_id"\s*+:\s*+"([-\p{XDigit}]{36})'
_ESCAPED_ASCII_PATTERN = r"\\u00([2-7]\p{XDigit})"


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its result instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the column's expression at every reference
    in the predicate. It cannot do so with the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


@cache
def _unique_marker() -> Column:
    """Return a marker that does not occur in the payload: a rare character, or the payload's hash as a fallback."""
    has_collision = col("payload").contains(_SHORT_MARK) | col("payload").contains(
        _ESCAPED_SHORT_MARK
    )
    return when(has_collision, concat(lit("#"), md5("payload"), lit("#"))).otherwise(
        _SHORT_MARK
    )


@cache
def _wrap_payload() -> Column:
    """Build a JSON array of the payload, with its numbers quoted between markers, followed by a sentinel object."""
    marked_number = concat(
        lit('$1"'), _MARKER_COLUMN, lit("$2"), _MARKER_COLUMN, lit('"')
    )
    quoted_by_scan = regexp_replace("payload", lit(_NEXT_NUMBER_PATTERN), marked_number)
    quoted_by_key = regexp_replace(
        "payload", lit(_KEYED_NUMBER_PATTERN), concat(lit('":'), marked_number)
    )
    quoted = when(
        col("payload").contains("[") | col("payload").rlike(_OTHER_NUMBER_PATTERN),
        quoted_by_scan,
    ).otherwise(quoted_by_key)
    return concat(lit("["), quoted, lit(',{"timestamp":"'), _MARKER_COLUMN, lit('"}]'))


def parsed_objects(
    messages: DataFrame,
    name: str,
    data_type: str,
    is_complete: Callable[[Column], Column] = lambda _: lit(False),
) -> DataFrame:
    """Parse the payload into a struct or map of strings, or null if it is not exactly one JSON object.

    On its own, ``from_json`` would convert numbers through a double and ignore anything after the first object.
    A marker that does not occur in the payload prevents both: each number is quoted between two markers, and an
    appended sentinel object holding the marker is the second element only if there is no trailing content.
    ``from_json`` also treats a malformed string as just an unreadable field, so the syntax is validated separately,
    except where ``is_complete`` confirms that no field was lost.
    """

    def is_sentinel(element: Column) -> Column:
        return element["timestamp"] == col(_MARKER_COLUMN)

    def null_if_malformed(element: Column) -> Column:
        return when(
            is_sentinel(element)
            | is_complete(element)
            | (json_array_length(_wrap_payload()) == 2),
            element,
        )

    elements = transform(
        from_json(_wrap_payload(), f"array<{data_type}>", _STRICT_JSON_OPTIONS),
        null_if_malformed,
    )
    marked_df = messages.withColumn(_MARKER_COLUMN, _unique_marker())
    is_single_object = (size(name) == 2) & is_sentinel(get(name, 1))
    return with_column_computed_once(marked_df, name, elements).withColumn(
        name, when(is_single_object, get(name, 0))
    )


def _original_text(value: Column) -> Column:
    """Strip the markers from a parsed value, returning a string's content or any other value's JSON text."""
    marker, quote = col(_MARKER_COLUMN), lit('"')
    unquoted = replace(replace(value, concat(quote, marker)), concat(marker, quote))
    return (
        when(~value.contains(marker), value)
        .when(value.startswith(marker), replace(value, marker))
        .otherwise(unquoted)
    )


@cache
def _extract_field_texts(*names: str) -> Column:
    """Return the original text of the given ``order`` fields. ``quantity`` is null unless it was a JSON number."""
    values = {name: col("order")[name] for name in names}
    if "quantity" in values:
        values["quantity"] = when(
            values["quantity"].startswith(col(_MARKER_COLUMN)), values["quantity"]
        )
    return transform(array(*values.values()), _original_text)


@cache
def _flat_values(*names: str) -> Column:
    """Return the delimited values of ``names`` if the payload is a flat object, otherwise the payload unchanged.

    A flat object is validated and extracted in one regex pass, provided these fields have the expected types and no
    escapes. Keys may appear in any order, the last duplicate key wins, and a missing key yields an empty value.
    """
    string_group = f'"({_UNESCAPED_CHAR_PATTERN}+)"'
    number_group = f"({_NUMBER_PATTERN})"
    value_patterns = {
        name: (
            string_group
            if ORDER_FIELDS.get(name, "string") == "string"
            else number_group
        )
        for name in names
    }
    value_patterns[rf'(?!(?:{"|".join(names)})")\w{{1,99}}+'] = (
        f"(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|null|true|false)"
    )
    member_pattern = "|".join(
        f'{key}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{value}'
        for key, value in value_patterns.items()
    )
    object_pattern = rf'\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:"(?:{member_pattern}){_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?=")|(?=\}})))++\}}{_WHITESPACE_PATTERN}\z'
    return regexp_replace(
        "payload",
        object_pattern,
        _SEPARATOR.join(f"${group + 1}" for group in range(len(names))),
    )


def _with_field_texts(messages: DataFrame, *names: str) -> DataFrame:
    """Add a ``texts`` array of the fields' original text, using the JSON parser only where the regex fast path fails."""
    delimited_df = with_column_computed_once(messages, "flat", _flat_values(*names))
    flat_df = with_column_computed_once(
        delimited_df,
        "flat",
        when(col("flat") != col("payload"), split("flat", _SEPARATOR)),
    )
    is_extracted = ~array_contains("flat", "")
    parsed_df = parsed_objects(
        flat_df.withColumns(
            {
                "whole_payload": col("payload"),
                "payload": when(is_extracted, None).otherwise(flat_df.payload),
            }
        ),
        "order",
        f"struct<{', '.join(f'{name}: string' for name in names)}>",
        lambda order: reduce(and_, (order[name].isNotNull() for name in names)),
    )
    texts_df = with_column_computed_once(
        parsed_df,
        "texts",
        when(is_extracted, col("flat")).otherwise(_extract_field_texts(*names)),
    )
    return texts_df.withColumn("payload", col("whole_payload"))


@cache
def _parse_amounts(*names: str) -> Column:
    """Parse all amounts in one array transform. An expression per column generates a method too large to JIT-compile."""
    return transform(array(*names), amount).alias("amounts")


def decode_orders(
    messages: DataFrame,
    read_time: Callable[[str], Column] = iso_time.instant,
    fields: Sequence[str] = tuple(ORDER_FIELDS),
) -> DataFrame:
    """Add the typed order ``fields`` and ``event_timestamp`` to every message. Other fields are not parsed.

    Missing or unparseable fields are null. All fields are null if the payload is not exactly one JSON object.
    """
    selected_fields = [*fields, "timestamp"]
    amount_fields = [name for name in fields if ORDER_FIELDS[name] == AMOUNT_TYPE]
    text_exprs = (
        f"texts[{index}] AS {name}" for index, name in enumerate(selected_fields)
    )
    texts_df = _with_field_texts(messages, *selected_fields).selectExpr(
        *messages.columns, *text_exprs
    )
    typed_df = with_column_computed_once(
        texts_df,
        "typed",
        struct(_parse_amounts(*amount_fields), read_time("timestamp").alias("instant")),
    )
    typed_exprs = {
        name: f"typed.amounts[{index}]" for index, name in enumerate(amount_fields)
    }
    typed_exprs["quantity"] = "try_cast(quantity AS int)"
    columns = (f"{typed_exprs.get(name, name)} AS {name}" for name in fields)
    return typed_df.selectExpr(
        *messages.columns, *columns, "typed.instant AS event_timestamp"
    )


def checked_orders(messages: DataFrame, *also: str) -> DataFrame:
    """Decode the fields needed for validation, plus those in ``also``, and add a ``rejection`` column.

    ``rejection`` is the first validation rule that a message fails. ``event_id`` is lowercased.
    """
    orders = decode_orders(messages, fields=(*CHECKED_FIELDS, *also))
    return orders.withColumns({"rejection": rejection(), "event_id": lower("event_id")})


def is_valid() -> Column:
    return col("rejection").isNull()


def valid_orders(messages: DataFrame, *also: str) -> DataFrame:
    """Return the ``checked_orders`` that pass all validation rules, one row per delivery."""
    return checked_orders(messages, *also).filter(is_valid()).drop("rejection")


def with_mentioned_ids(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per lowercased ``mentioned_id``, at a fraction of the cost of decoding.

    A message's decoded ID is always included if it is a UUID, even if the ID or its key contains escapes.
    Additional matches come from nested or duplicate keys and from malformed payloads.
    """
    payload = col("payload")
    unescaped = url_decode(
        regexp_replace(replace(payload, lit("%")), _ESCAPED_ASCII_PATTERN, "%$1")
    )
    mentioned_ids = regexp_extract_all(
        when(payload.contains(r"\u00"), unescaped).otherwise(payload),
        lit(_MENTIONED_ID_PATTERN),
    )
    return messages.withColumn("mentioned_id", explode(mentioned_ids)).withColumn(
        "mentioned_id", lower("mentioned_id")
    )


def filter_matching_mentioned_id(orders: DataFrame) -> DataFrame:
    """Keep the decoded ``with_mentioned_ids`` rows whose ``event_id`` equals their ``mentioned_id``."""
    return orders.filter(col("event_id") == col("mentioned_id")).drop("mentioned_id")
