"""Reading loosely typed JSON posts.

A body is parsed once into a VARIANT. Fields are read back as text: a JSON
string as it is, a number as its decimal text, absent or JSON null as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(body: Column) -> Column:
    """VARIANT of the body, NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def is_object(body: Column, parsed: Column) -> Column:
    """True when the body parsed and its top level is an object."""
    return parsed.isNotNull() & body.rlike(r"^[ \t\r\n]*\{")


def text(parsed: Column, field: str) -> Column:
    """Text of a top-level field."""
    return F.try_variant_get(parsed, f"$.{field}", "string")


def has_field(parsed: Column, field: str) -> Column:
    """True when the object has the key, whatever its value (JSON null included)."""
    return F.try_variant_get(parsed, f"$.{field}", "variant").isNotNull()


def with_number_field(body: Column, parsed: Column, field: str, value: Column) -> Column:
    """JSON text of the object ``body`` with ``field`` set to the number ``value``.

    Every other key keeps its value, numbers and nesting unchanged; an existing
    ``field`` is replaced, not duplicated. Most objects lack the field, and for
    them the member is spliced in after the opening brace as text; only objects
    that carry it are rebuilt through a map.
    """
    member = F.concat(F.lit(f'"{field}":'), value.cast("string"))
    empty = body.rlike(r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*$")
    spliced = F.concat(F.lit("{"), member, F.when(empty, F.lit("}")).otherwise(
        F.concat(F.lit(","), F.regexp_replace(body, r"^[ \t\r\n]*\{", ""))))
    fields = F.try_variant_get(parsed, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _v: k != F.lit(field))
    added = F.create_map(F.lit(field), F.parse_json(value.cast("string")))
    rebuilt = F.to_json(F.map_concat(kept, added))
    return F.when(has_field(parsed, field), rebuilt).otherwise(spliced)


def present(c: Column) -> Column:
    """Non-null and not the empty string."""
    return c.isNotNull() & (c != F.lit(""))
