"""Column expressions for decoding message-bus bodies.

Producers wrap each record's JSON text in a JSON string literal (the record
is encoded twice); some messages carry the object encoded once.  Bodies are
parsed into Spark's VARIANT type, which keeps everything JVM-side:

* ``unwrapped_text``  - the body with one string-literal wrapping removed.
* ``parsed``          - the unwrapped text as a VARIANT (SQL NULL if not JSON).
* ``conforms``        - does a VARIANT hold only values of the kinds a Spark
                        type allows (integers for BIGINT, strings for STRING,
                        objects for structs, ...)?  Nulls and absent fields
                        always conform.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, VariantType)

# JSON white space around a value.
_JSON_WS = "[ \\t\\r\\n]*"
INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _variant(text: Column) -> Column:
    """``text`` as a VARIANT, or null unless it is one whole JSON value.

    The parser stops after the first value, so the text is parsed inside an object and its
    values are counted inside an array: whatever follows the value breaks at least one of the two.
    """
    inside = F.call_function("try_parse_json", F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone, F.call_function("try_variant_get", inside, F.lit("$.v"), F.lit("variant")))


def is_string_literal(value: Column) -> Column:
    """True for a body that is a valid JSON string literal."""
    return F.coalesce(value.rlike(f"^{_JSON_WS}\"") & _variant(value).isNotNull(), F.lit(False))


def unwrapped_text(value: Column) -> Column:
    """The body with one JSON string-literal wrapping removed, else unchanged."""
    inner = F.call_function("variant_get", _variant(value), F.lit("$"), F.lit("string"))
    return F.when(is_string_literal(value), inner).otherwise(value)


def parsed(text: Column) -> Column:
    """``text`` parsed as JSON into a VARIANT; SQL NULL when it is not JSON."""
    return _variant(text)


def is_object_text(text: Column) -> Column:
    """True when ``text`` is a JSON object (checked without building its schema)."""
    return F.coalesce(text.rlike(f"^{_JSON_WS}\\{{") & _variant(text).isNotNull(), F.lit(False))


def kind(node: Column) -> Column:
    """Kind name of a VARIANT node: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; SQL NULL when absent."""
    return F.call_function("schema_of_variant", node)


def field(node: Column, name: str) -> Column:
    return F.call_function("variant_get", node, F.lit(f"$.{name}"))


def _shadow(dtype: DataType) -> DataType:
    """``dtype`` with every scalar leaf replaced by VARIANT."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _shadow(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_shadow(dtype.elementType), True)
    return VariantType()


def _leaf_ok(leaf: Column, dtype: DataType) -> Column:
    """Whether a VARIANT leaf is absent, null or of an accepted kind.  The kind is named once
    for each leaf, since that takes longer than comparing it."""
    if isinstance(dtype, (LongType, IntegerType)):
        ok = kind(leaf).isin("VOID", *INTEGER_KINDS)
    elif isinstance(dtype, DoubleType):
        ok = F.split_part(kind(leaf), F.lit("("), F.lit(1)).isin("VOID", *INTEGER_KINDS, "DOUBLE", "FLOAT", "DECIMAL")
    elif isinstance(dtype, BooleanType):
        ok = kind(leaf).isin("VOID", "BOOLEAN")
    elif isinstance(dtype, StringType):
        ok = kind(leaf).isin("VOID", "STRING")
    else:
        raise TypeError(f"no kind rule for {dtype}")
    return F.coalesce(ok, F.lit(True))


def _leaves_ok(col: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        out = F.lit(True)
        for f in dtype.fields:
            out = out & _leaves_ok(col.getField(f.name), f.dataType)
        return out
    if isinstance(dtype, ArrayType):
        return F.coalesce(F.forall(col, lambda e: _leaves_ok(e, dtype.elementType)), F.lit(True))
    return _leaf_ok(col, dtype)


def _is_null(node: Column) -> Column:
    """True for an absent value and for JSON's null."""
    return node.isNull() | F.call_function("is_variant_null", node)


def shapes_conform(node: Column, shadow: Column, dtype: DataType, path: str = "$") -> Column:
    """Whether objects and arrays sit where ``dtype`` has structs and arrays.

    ``shadow`` is the result of ``leaf_variants``, in which a value of another shape has
    become null.  So only nulls are looked up in the original; a null or absent value
    conforms, and so does a null element.
    """
    if isinstance(dtype, ArrayType):
        if not isinstance(dtype.elementType, StructType):
            return F.lit(True)
        elements = F.call_function("try_variant_get", node, F.lit(path), F.lit("array<variant>"))
        nulls = F.size(F.filter(shadow, lambda e: e.isNull()))
        return F.coalesce((nulls == 0) | (nulls == F.size(F.filter(elements, _is_null))), F.lit(True))
    out = F.lit(True)
    for f in dtype.fields:
        if isinstance(f.dataType, (StructType, ArrayType)):
            inner, value = f"{path}.{f.name}", shadow.getField(f.name)
            original = F.call_function("try_variant_get", node, F.lit(inner), F.lit("variant"))
            out = out & F.when(value.isNull(), _is_null(original)).otherwise(shapes_conform(node, value, f.dataType, inner))
    return out


def leaf_variants(node: Column, dtype: DataType) -> Column:
    """``node`` cast to ``dtype``'s shape with every scalar leaf kept as VARIANT.

    The cast fails (null) if an object or array sits where the other or a
    scalar belongs.
    """
    return F.call_function("try_variant_get", node, F.lit("$"), F.lit(_shadow(dtype).simpleString()))


def leaves_conform(shadow: Column, dtype: DataType) -> Column:
    """Whether a ``leaf_variants`` result exists and every leaf has an accepted kind."""
    return F.coalesce(shadow.isNotNull() & _leaves_ok(shadow, dtype), F.lit(False))


def conforms(node: Column, dtype: DataType) -> Column:
    """Whether every value under ``node`` has a kind that ``dtype`` accepts.

    One cast pulls the whole object apart into a struct whose leaves are still
    VARIANT, then each scalar leaf is checked by its kind.
    """
    return leaves_conform(leaf_variants(node, dtype), dtype)


def typed_field(node: Column, field: StructField) -> Column:
    """One field of a conforming VARIANT object, cast to its type."""
    return F.call_function("try_variant_get", node, F.lit(f"$.{field.name}"), F.lit(field.dataType.simpleString()))


def as_struct(node: Column, dtype: StructType) -> Column:
    """Cast a conforming VARIANT object to a struct of ``dtype``."""
    return F.call_function("try_variant_get", node, F.lit("$"), F.lit(dtype.simpleString()))
