"""Strict JSON reading of Bronze text with typed field extraction.

A Bronze line is accepted only when it holds exactly one JSON object.
Spark's parsers stop after the first value, so the text is parsed inside
an array and inside an object instead: text after the object then either
adds an array element or breaks the syntax of one of the two forms.
``NaN`` and ``Infinity`` are numbers in this feed; ``parse_json`` rejects
them, so a line that fails is parsed again with those bare tokens turned
into marked strings, which the numeric extractors turn back into doubles.

Fields are typed the way the feed promises them: a wrong-typed value is
null, except that an integral number (``150.0``) fills an integer field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space and the ASCII information separators; none lies above U+3000.
_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# Text up to the next bare non-finite number, stepping over strings whole, and that token.
_NON_FINITE = (
    r'(?s)\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!NaN|Infinity)|N(?!aN)|I(?!nfinity))*+)'
    r"(-?(?:NaN|Infinity))(?=\s*[,\]}])"
)
_MARK = "\u0000"

# An object, one more plain value and the end of an array around them.
_CLOSES_ARRAY = r"\}\s*,[^,\[\]{}]*\]"


def strip_line(line: Column) -> Column:
    """The line without surrounding white space and one trailing comma.

    A line that holds only a comma keeps it: it is not blank, and not an object.
    """
    bare = F.btrim(line, F.lit(_SPACE))
    return F.when(bare.endswith(",") & (bare != ","), F.left(bare, F.length(bare) - 1)).otherwise(bare)


def _strict(text: Column) -> Column:
    """Parse ``text`` as a variant when it is exactly one JSON object, else null.

    ``[text, 0]`` must hold exactly the object and the 0.  A text that itself could
    supply the second element and close the array must also parse as ``{"m": text}``,
    where that bracket is an error; few texts need this second look.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit(", 0]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}")))
    items = F.try_variant_get(as_element, "$", "array<variant>")
    first = F.try_variant_get(as_element, "$[0]", "variant")
    one_object = (
        (F.array_size(items) == 2)
        & (F.try_variant_get(as_element, "$[1]", "int") == 0)
        & F.schema_of_variant(first).startswith("OBJECT")
        & (~text.rlike(_CLOSES_ARRAY) | as_member.isNotNull())
    )
    return F.when(one_object, first)


def parse_object(text: Column) -> Column:
    """Variant of a text holding exactly one JSON object (NaN allowed), else null.

    Of a repeated key the last value counts, which Spark reads only when told to.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marked = F.regexp_replace(text, _NON_FINITE, '$1"\\\\u0000$2"')
    return F.coalesce(_strict(text), F.when(text.contains("NaN") | text.contains("Infinity"), _strict(marked)))


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_type(value: Column) -> Column:
    """``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    kind = _kind(value)
    marked = F.try_variant_get(value, "$", "string").startswith(_MARK)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "BOOLEAN", "boolean")
        .when(kind == "STRING", F.when(marked, "number").otherwise("string"))
        .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number")
    )


def field(obj: Column, name: str) -> Column:
    """The member ``name`` of a variant object, as a variant (null when absent)."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def as_integer(value: Column, type_name: str = "bigint", kind: Column | None = None) -> Column:
    """An integral JSON number as ``type_name``; anything else is null."""
    kind = _kind(value) if kind is None else kind
    as_double = F.try_variant_get(value, "$", "double")
    integral = (kind == "BIGINT") | (
        (kind.startswith("DECIMAL") | (kind == "DOUBLE")) & (as_double == F.floor(as_double))
    )
    return F.when(integral, F.try_variant_get(value, "$", type_name))


def as_double(value: Column, kind: Column | None = None) -> Column:
    """A JSON number, or a marked non-finite token, as a double."""
    kind = _kind(value) if kind is None else kind
    numeric = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(numeric, F.try_variant_get(value, "$", "double"))
        .when((kind == "STRING") & text.startswith(_MARK), F.substring(text, 2, 16).cast("double"))
    )


def as_string(value: Column, kind: Column | None = None) -> Column:
    """A JSON string, exactly as written."""
    kind = _kind(value) if kind is None else kind
    text = F.try_variant_get(value, "$", "string")
    return F.when((kind == "STRING") & ~text.startswith(_MARK), text)


def as_boolean(value: Column, kind: Column | None = None) -> Column:
    kind = _kind(value) if kind is None else kind
    return F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def as_int_array(value: Column, kind: Column | None = None) -> Column:
    """A JSON array of integral numbers as array<int>; null if any element is not one."""
    kind = _kind(value) if kind is None else kind
    items = F.try_variant_get(value, "$", "array<variant>")
    ok = F.forall(items, lambda e: F.is_variant_null(e) | as_integer(e, "int").isNotNull())
    return F.when(kind.startswith("ARRAY") & ok, F.transform(items, lambda e: as_integer(e, "int")))


_EXTRACT = {
    T.LongType(): lambda v, k: as_integer(v, "bigint", k),
    T.IntegerType(): lambda v, k: as_integer(v, "int", k),
    T.DoubleType(): as_double,
    T.StringType(): as_string,
    T.BooleanType(): as_boolean,
    T.ArrayType(T.IntegerType()): as_int_array,
}


def typed_fields(obj: Column, fields: list[tuple[str, T.DataType]]) -> list[Column]:
    """One typed column per ``(name, type)`` read from the object ``obj``."""
    return [_EXTRACT[t](field(obj, n), None).cast(t).alias(n) for n, t in fields]


def with_typed_fields(df: DataFrame, obj_col: str, fields: list[tuple[str, T.DataType]],
                      keep: list[str]) -> DataFrame:
    """``keep`` columns plus one typed column per field of the object column.

    Done in steps (member variants, their kinds, then values) so each member
    is looked up once and each step stays small enough for generated code.
    """
    members = df.select(*keep, *[field(F.col(obj_col), n).alias(f"_v_{n}") for n, _ in fields])
    kinds = members.select("*", *[_kind(F.col(f"_v_{n}")).alias(f"_k_{n}") for n, _ in fields])
    return kinds.select(
        *keep, *[_EXTRACT[t](F.col(f"_v_{n}"), F.col(f"_k_{n}")).cast(t).alias(n) for n, t in fields]
    )
