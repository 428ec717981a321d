"""Schema-driven conversion between Spark types and tagged values, at any nesting depth."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    named_struct,
    raise_error,
    regexp_extract,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tablework.functions import json_text, prefixed, tagged
from tablework.functions.binding import let, let_typed
from tablework.functions.encoding import from_base64

_TAGGED_NULL = '{"NULL":true}'


class MixedList(StructType):
    """Marker type for a struct encoded as a list (tag L) of its field values, in order."""


class BinarySet(StructType):
    """Marker type for a struct encoded as one binary set (tag BS), or NULL if the set is empty.

    Supports at most one double field and one timestamp field, each a scalar or an array.
    """


class SetOf(ArrayType):
    """Marker type for an array encoded as a string set (tag SS) or a number set (tag NS).

    Elements are deduplicated. An empty or null array is encoded as NULL, which decodes to an
    empty set. A null element fails the job.
    """


class OffsetTime(StructType):
    """A timestamp with its UTC offset, as a struct of ``instant`` and ``offset_minutes``.

    Encoded as type-prefixed bytes, which can also be decoded as a plain timestamp.
    """

    def __init__(self):
        super().__init__()
        self.add("instant", TimestampType()).add("offset_minutes", IntegerType())

    @staticmethod
    def of(instant: Column, offset: Column) -> Column:
        """Build an ``OffsetTime`` struct, or return null if ``instant`` is null."""
        fields = instant.alias("instant"), offset.alias("offset_minutes")
        return when(instant.isNotNull(), struct(*fields))


def encode(value: Column, data_type: DataType, prefix_types: bool = False) -> Column:
    """Encode ``value`` as a compact tagged JSON string. Nulls are encoded with the NULL tag.

    Raises TypeError for unsupported types. With ``prefix_types``, doubles and timestamps are also
    supported and are encoded as type-prefixed bytes.
    """

    def encode_child(child: Column, child_type: DataType) -> Column:
        return encode(child, child_type, prefix_types)

    def encode_entry(entry: Column) -> Column:
        name = json_text.quote_string(entry["key"])
        return concat(name, lit(":"), encode_child(entry["value"], value_type))

    match data_type:
        case StringType() | NullType():
            tag = "S"
            content = json_text.quote_string(value.cast("string"))
        case IntegralType() | DecimalType():
            tag = "N"
            content = concat(lit('"'), tagged.digits(value), lit('"'))
        case BooleanType():
            tag, content = "BOOL", value.cast("string")
        case BinaryType():
            tag, content = "B", json_text.quote_string(value)
        case DoubleType() | TimestampType() if prefix_types:
            tag = "B"
            content = json_text.quote_string(_encode_prefixed(value, data_type))
        case OffsetTime():
            value = prefixed.encode_instant(value["instant"], value["offset_minutes"])
            tag, content = "B", json_text.quote_string(value)
        case SetOf():
            return _encode_set(value, data_type.elementType)
        case BinarySet():
            members = concat(
                *(_encode_set_members(value[f.name], f.dataType) for f in data_type)
            )
            return replace(
                encode_binary_set(members), lit('{"BS":[]}'), lit(_TAGGED_NULL)
            )
        case MixedList():
            fields = array(
                *(encode_child(value[f.name], f.dataType) for f in data_type)
            )
            tag = "L"
            content = _join_in_brackets("[]", fields)
        case ArrayType(elementType=element_type):
            tag = "L"
            content = _join_in_brackets(
                "[]", transform(value, lambda x: encode_child(x, element_type))
            )
        case StructType():
            tag = "M"
            content = encode_members(value, data_type, prefix_types)
        case MapType(keyType=StringType(), valueType=value_type):
            tag = "M"
            content = _join_in_brackets(
                "{}", transform(map_entries(value), encode_entry)
            )
        case _:
            raise TypeError(f"{data_type.simpleString()} has no tagged form")
    text = concat(lit(f'{{"{tag}":'), content, lit("}"))
    return when(value.isNull(), _TAGGED_NULL).otherwise(text)


def encode_members(
    value: Column, schema: StructType, prefix_types: bool = False
) -> Column:
    """Encode a struct as a JSON object string with one tagged value per field, in schema order."""

    def encode_field(field: StructField) -> Column:
        name = lit(f"{json.dumps(field.name, ensure_ascii=False)}:")
        return concat(name, encode(value[field.name], field.dataType, prefix_types))

    return _join_in_brackets("{}", array(*map(encode_field, schema)))


def encode_binary_set(values: Column) -> Column:
    """Encode the distinct non-null elements of a binary array as a binary set (tag BS)."""
    members = sort_array(array_distinct(array_compact(values)))
    return to_json(named_struct(lit("BS"), members))


def decode(parsed: Column, data_type: DataType) -> Column:
    """Decode a parsed tagged value to ``data_type``. Parts that don't match it become null."""

    def extract_string(tag: str) -> Column:
        return json_text.string_at(tagged.get_content(parsed, tag))

    def decode_number(pattern: str) -> Column:
        return regexp_extract(extract_string("N"), rf"\A{pattern}\z", 0).try_cast(
            data_type
        )

    def decode_list(decoder: Callable[[Column], Column]) -> Column:
        elements = json_text.elements_at(tagged.get_content(parsed, "L"))
        return let_typed(elements, "array<string>", decoder)

    def decode_map(decoder: Callable[[Column], Column]) -> Column:
        members = json_text.object_members(tagged.get_content(parsed, "M"))
        return let_typed(members, "map<string,string>", decoder)

    def decode_struct(members: Column) -> Column:
        def decode_field(field: StructField) -> Column:
            return decode(try_element_at(members, lit(field.name)), field.dataType)

        return build_struct(members, map(decode_field, data_type))

    def decode_mixed_list(elements: Column) -> Column:
        indexed_fields = enumerate(data_type)
        return build_struct(
            elements, (decode(get(elements, i), f.dataType) for i, f in indexed_fields)
        )

    def decode_binary_set_fields(members: Column) -> Column:
        return build_struct(
            members, (_decode_set_field(members, f.dataType) for f in data_type)
        )

    def decode_offset_time(data: Column) -> Column:
        return OffsetTime.of(prefixed.to_instant(data), prefixed.decode_offset(data))

    def decode_set(entry: Column) -> Column:
        tag = entry["key"]
        member_type = data_type.elementType
        raw_members = json_text.elements_at(entry["value"])
        values = transform(
            raw_members,
            lambda x: decode_set_member(json_text.string_at(x), member_type),
        )
        return when(tag == _set_tag(member_type), values).when(tag == "NULL", array())

    def build_struct(source: Column, values: Iterable[Column]) -> Column:
        fields = (
            value.alias(name)
            for value, name in zip(values, data_type.names, strict=True)
        )
        return when(source.isNotNull(), struct(*fields))

    match data_type:
        case StringType():
            return extract_string("S")
        case IntegralType():
            return decode_number(tagged.WHOLE_NUMBER)
        case DecimalType():
            return decode_number(tagged.NUMBER)
        case BooleanType():
            flag = regexp_extract(
                tagged.get_content(parsed, "BOOL"), r"\A(true|false)\z", 1
            )
            return flag.try_cast(data_type)
        case BinaryType():
            return let(extract_string("B"), from_base64)
        case DoubleType():
            return let(decode(parsed, BinaryType()), prefixed.to_float)
        case TimestampType():
            return let(decode(parsed, BinaryType()), prefixed.to_instant)
        case OffsetTime():
            return let(decode(parsed, BinaryType()), decode_offset_time)
        case SetOf():
            return let(json_text.single_member(parsed), decode_set)
        case BinarySet():
            raw_members = json_text.elements_at(tagged.get_content(parsed, "BS"))
            members = transform(
                raw_members, lambda x: let(json_text.string_at(x), from_base64)
            )
            return let(members, decode_binary_set_fields)
        case MixedList():
            return decode_list(decode_mixed_list)
        case ArrayType(elementType=child_type):
            return decode_list(
                lambda elements: transform(elements, lambda x: decode(x, child_type))
            )
        case StructType():
            return decode_map(decode_struct)
        case MapType(keyType=StringType(), valueType=child_type):
            return decode_map(
                lambda entries: transform_values(
                    entries, lambda _, v: decode(v, child_type)
                )
            )
        case _:
            raise TypeError(f"{data_type.simpleString()} has no tagged form")


def decode_text(text: Column, data_type: DataType) -> Column:
    """Decode tagged JSON to ``data_type``. Strings and numbers skip the JSON parser if possible."""
    match data_type:
        case StringType():
            return tagged.text(text)
        case IntegralType():
            return tagged.decode_integer(text).try_cast(data_type)
        case DecimalType():
            return tagged.decimal(text, data_type.simpleString())
    return let(json_text.parse(text), lambda parsed: decode(parsed, data_type))


def decode_set_member(text: Column, member_type: DataType) -> Column:
    """Decode a serialized :class:`SetOf` member to ``member_type``, or return null if invalid."""
    if _set_tag(member_type) == "SS":
        return text
    return regexp_extract(text, r"\A-?[0-9]++(?:\.[0-9]++)?\z", 0).try_cast(member_type)


def decode_binary_set(text: Column) -> Column:
    """Decode a binary set (tag BS) to a binary array, or return null for any other input."""
    return from_json(text, "BS array<binary>", json_text.UNLIMITED_PARSER_OPTIONS)["BS"]


def _set_tag(member_type: DataType) -> str:
    match member_type:
        case StringType():
            return "SS"
        case IntegralType() | DecimalType():
            return "NS"
    raise TypeError(
        f"a set holds either texts or numbers, not {member_type.simpleString()}"
    )


def _encode_set(values: Column, member_type: DataType) -> Column:
    members = sort_array(array_distinct(values)).try_cast("array<string>")
    text = to_json(named_struct(lit(_set_tag(member_type)), members))
    null_check = when(exists(values, isnull), raise_error("a set cannot hold a null"))
    return null_check.when(array_size(values) > 0, text).otherwise(_TAGGED_NULL)


def _join_in_brackets(brackets: str, elements: Column) -> Column:
    return concat(lit(brackets[0]), concat_ws(",", elements), lit(brackets[1]))


def _encode_prefixed(value: Column, data_type: DataType) -> Column:
    match data_type:
        case DoubleType():
            return prefixed.encode_float(value)
        case TimestampType():
            return prefixed.encode_instant(value)
    raise TypeError(f"{data_type.simpleString()} has no tagged form inside a set")


def _encode_set_members(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, ArrayType):
        return array(_encode_prefixed(value, data_type))
    members = transform(value, lambda x: _encode_prefixed(x, data_type.elementType))
    return coalesce(members, array())


def _decode_set_field(members: Column, data_type: DataType) -> Column:
    is_array = isinstance(data_type, ArrayType)
    is_double = (data_type.elementType if is_array else data_type) == DoubleType()
    decoder = prefixed.to_float if is_double else prefixed.to_instant
    values = sort_array(array_compact(transform(members, lambda x: decoder(x))))
    return values if is_array else get(values, 0)
