"""Build, serialize and parse ordered lists of (label, count) pairs.

The JSON format is ``[["Acme",2],["Birch",1]]`` and the delimited format is ``Acme:2|Birch:1``.
In a DataFrame, a list is an array of structs with fields named ``brand`` and ``n`` by default.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    concat,
    forall,
    get,
    lit,
    negative,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from shelfscope.functions.columns import ColumnOrName, as_column
from shelfscope.functions.json_text import from_json

DELIMITER = "|"

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_JSON_PAIR = r'\[\s*+"(?:[^"\\]++|\\.)*+"\s*+,\s*+-?\d++\s*+\]\s*+'
_JSON_PAIRS = rf"\A\s*+\[\s*+(?:{_JSON_PAIR}(?:,\s*+{_JSON_PAIR})*+)?\][ \t\r\n]*+\z"
_COUNT_SUFFIX = r":(\d{1,18})\z"


def sorted_pairs(label: str = "brand", count: str = "n") -> Column:
    """Aggregate a group's rows into pairs sorted by count descending, then by label."""
    ordered = sort_array(collect_list(struct(negative(count).alias(count), label)))
    return transform(
        ordered,
        lambda pair: struct(pair[label].alias(label), (-pair[count]).alias(count)),
    )


def pairs_to_json(
    pairs: ColumnOrName, label: str = "brand", count: str = "n"
) -> Column:
    """Serialize pairs to JSON with unquoted counts."""

    def serialize_pair(pair: Column) -> Column:
        # Spark arrays cannot mix strings and numbers, so append the count to the serialized label.
        prefix = rtrim(to_json(array(pair[label])), lit("]"))
        return concat(prefix, lit(","), pair[count].cast("string"), lit("]"))

    return concat(lit("["), array_join(transform(pairs, serialize_pair), ","), lit("]"))


def pairs_from_json(
    text: ColumnOrName, label: str = "brand", count: str = "n"
) -> Column:
    """Parse JSON pairs. Return null unless every pair is a string and a 64-bit integer."""
    text = as_column(text)
    pairs = transform(
        from_json(text, "array<array<string>>"),
        lambda pair: struct(
            get(pair, 0).alias(label), get(pair, 1).try_cast("long").alias(count)
        ),
    )
    counts_in_range = forall(pairs, lambda pair: pair[count].isNotNull())
    return when(text.rlike(_JSON_PAIRS) & counts_in_range, pairs)


def filter_delimiter_safe_pairs(pairs: ColumnOrName, label: str = "brand") -> Column:
    """Drop pairs whose label contains the delimiter, which the delimited format cannot escape."""
    return F.filter(pairs, lambda pair: ~pair[label].contains(DELIMITER))


def pairs_to_delimited(
    pairs: ColumnOrName, label: str = "brand", count: str = "n"
) -> Column:
    """Serialize the pairs that pass ``filter_delimiter_safe_pairs`` to a delimited string."""
    entries = transform(
        filter_delimiter_safe_pairs(pairs, label),
        lambda pair: concat(pair[label], lit(":"), pair[count].cast("string")),
    )
    return array_join(entries, DELIMITER)


def pairs_from_delimited(
    text: ColumnOrName, label: str = "brand", count: str = "n"
) -> Column:
    """Parse delimited pairs. An entry without a count becomes a label with a null count."""

    def parse_entry(entry: Column) -> Column:
        return struct(
            regexp_replace(entry, _COUNT_SUFFIX, "").alias(label),
            regexp_extract(entry, _COUNT_SUFFIX, 1).try_cast("long").alias(count),
        )

    entries = when(as_column(text) == "", array()).otherwise(
        split(text, rf"\{DELIMITER}")
    )
    return transform(entries, parse_entry)
