"""Expressions over schemaless JSON records.

A record is parsed into two maps keyed by the exact key spelling:

* ``rec``: the value as text.  A JSON string is the string itself, a JSON null
  is SQL null, and any other value is its compact JSON text (no white space
  between tokens, non-ASCII characters kept, object keys in source order).
* ``kinds``: the JSON type of each value: string, array, number, boolean,
  object or null.

If a key repeats within one object, its last occurrence wins in both maps.
Key presence is ``map_contains_key``: a key that holds JSON null is present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_MAP = "map<string,string>"
VARIANT_MAP = "map<string,variant>"


def parse_text_map(record: Column) -> Column:
    """JSON object text to ``map<string,string>``; null when not one object.

    Read as the only element of an array, since the parser ignores what follows
    a complete object on its own.
    """
    items = F.from_json(F.concat(F.lit("["), record, F.lit("]")), f"array<{TEXT_MAP}>", {"allowSingleQuotes": "false"})
    return F.transform(F.array(items), lambda a: F.when(F.size(a) == 1, a[0]))[0]


def is_json(record: Column) -> Column:
    """Whether a text is one JSON value of any kind."""
    items = F.from_json(F.concat(F.lit("["), record, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(items) == 1, F.lit(False))


def variant_kind(value: Column) -> Column:
    """JSON type name of a variant value."""
    schema = F.schema_of_variant(value)
    return (F.when(schema == "STRING", "string")
            .when(schema == "VOID", "null")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema.startswith("OBJECT"), "object")
            .otherwise("number"))


def parse_variant_map(record: Column) -> Column:
    """JSON object text to ``map<string,variant>`` (repeated keys stay repeated)."""
    return F.from_json(record, VARIANT_MAP)


def last_entries(m: Column) -> Column:
    """The entries of a map with repeated keys reduced to each key's last one.

    JSON parsing keeps a repeated key as several map entries; a record whose
    keys are all distinct (the usual case) is passed through untouched.
    """
    entries = F.map_entries(m)
    keys = F.map_keys(m)
    last_only = F.filter(
        entries,
        lambda e, i: ~F.array_contains(
            F.slice(keys, i + 2, F.greatest(F.size(keys) - i - 1, F.lit(0))), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last_only)


def last_wins(m: Column) -> Column:
    """A map whose repeated keys keep only their last value."""
    return F.map_from_entries(last_entries(m))


def kind_map(variant_map: Column) -> Column:
    """Key -> JSON type map from a variant map, the last occurrence of a
    repeated key winning.

    Apply it to a column computed in an earlier projection: the expression
    refers to its input several times.
    """
    return F.map_from_entries(
        F.transform(last_entries(variant_map),
                    lambda e: F.struct(e["key"].alias("key"), variant_kind(e["value"]).alias("value"))))


def has_key(rec: Column, key: str) -> Column:
    return F.map_contains_key(rec, F.lit(key))


def text_of(rec: Column, key: str) -> Column:
    return rec.getItem(key)


def kind_of(kinds: Column, key: str) -> Column:
    return kinds.getItem(key)


def string_only(text: Column, kind: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind == "string", text)


def list_to_text(text: Column, kind: Column) -> Column:
    """A string passes through; the strings of a list are joined with single
    spaces, its other elements left out; else null."""
    strings = F.filter(F.from_json(text, "array<variant>"), lambda v: F.schema_of_variant(v) == "STRING")
    return (F.when(kind == "string", text)
            .when(kind == "array", F.array_join(F.transform(strings, lambda v: v.cast("string")), " ")))


def as_string_array(text: Column, kind: Column) -> Column:
    """A string becomes a one-element array, a list keeps its elements in order
    (non-string elements as JSON text), any other non-null value becomes one
    element of JSON text; null or absent gives null."""
    return (F.when(kind == "array", F.from_json(text, "array<string>"))
            .when(kind.isNotNull() & (kind != "null"), F.array(text)))


def json_text(text: Column, kind: Column) -> Column:
    """Compact JSON text of a value: strings are quoted, JSON null is SQL null."""
    quoted = F.to_json(F.array(text))
    inner = quoted.substr(F.lit(2), F.length(quoted) - 2)
    return F.when(kind == "string", inner).when(kind != "null", text)
