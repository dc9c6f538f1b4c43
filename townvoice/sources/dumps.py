"""Parse JSON Lines dumps into the flat schemas of the raw tables.

Known fields are first read as variants, because Spark's typed JSON reader is lenient: it coerces
numbers to strings and silently converts fields of the wrong type to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    from_json,
    get,
    ifnull,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    md5,
    regexp_extract,
    rint,
    schema_of_variant,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StructField,
    StructType,
    VariantType,
)

from townvoice.schemas import (
    BUSINESS,
    BUSINESSES,
    DOUBLE,
    ID_COLUMN,
    LONG,
    REVIEW,
    REVIEWS,
    TEXT,
)

SCHEMAS = {BUSINESS: BUSINESSES, REVIEW: REVIEWS}

# Nested JSON objects that are flattened into columns named <object>_<lowercase key>.
NESTED_OBJECTS = {BUSINESS: ("hours", "attributes"), REVIEW: ()}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A(?!0000)(\d{{4}}-\d\d-\d\d) {_TIME_PATTERN}\z"


def _parse_objects(lines_df: DataFrame, fields: list[str]) -> DataFrame:
    """Parse `fields` into a ``record`` column, null unless the line is exactly one JSON object.

    The parser ignores content after the first value. To detect it, the line is wrapped in an array
    and followed by a sentinel it cannot contain: its own hash. The line is valid only if the
    sentinel is parsed as the second element.
    """
    schema = StructType([StructField(name, VariantType()) for name in fields]).add(
        "_seal", TEXT
    )
    sentinel = md5("line")
    wrapped = concat(lit("["), "line", lit(',{"_seal":"'), sentinel, lit('"}]'))
    parsed_df = lines_df.withColumn(
        "record", from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)
    )
    is_single_object = get("record", 1)["_seal"] == sentinel
    return parsed_df.withColumn("record", when(is_single_object, get("record", 0)))


def _get_json_field(json_object: Column, key: str) -> Column:
    entries = map_entries(json_object.try_cast("map<string, variant>"))
    matches = F.filter(entries, lambda entry: lower(entry["key"]) == key)
    return try_element_at(matches, lit(-1))["value"]


def _cast_variant(field: str, target_type: DataType) -> Column:
    """Cast a variant column to `target_type`, returning null for incompatible JSON values."""
    value = col(field)
    variant_type = schema_of_variant(field)
    is_number = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
        "DECIMAL"
    )
    number = when(is_number, value.try_cast(DOUBLE))
    text = when(variant_type == "STRING", value.try_cast(TEXT))
    if target_type == DOUBLE:
        return when(F.abs(number) < float("inf"), number)
    if target_type == LONG:
        return when(number == rint(number), value.try_cast(LONG))
    if target_type == DateType():
        return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast(target_type)
    return text


def parse_dump(lines_df: DataFrame, entity: str) -> DataFrame:
    """Parse the lines of one entity (business or review) into ``line_id`` and raw table columns.

    A line is valid if it is a single JSON object with an ID and each known field is absent, null or
    of the expected type. Rejected lines get a ``reason`` and keep their raw text in ``line``.
    """
    schema = SCHEMAS[entity]
    nested = NESTED_OBJECTS[entity]
    variants = {name: col("record")[name] for name in nested}
    top_level_fields = list(nested)
    for name in schema.names:
        parent, _, key = name.partition("_")
        if parent in nested:
            variants[name] = _get_json_field(variants[parent], key)
        else:
            variants[name] = col("record")[name]
            top_level_fields.append(name)
    records_df = _parse_objects(
        lines_df.filter(col("entity") == entity), top_level_fields
    )
    typed = struct(
        *[
            _cast_variant(field.name, field.dataType).alias(field.name)
            for field in schema
        ]
    )
    typed_df = records_df.withColumns(variants).withColumn("typed", typed)

    type_checks = {name: col("typed")[name].isNotNull() for name in schema.names}
    type_checks |= {
        name: schema_of_variant(name).startswith("OBJECT") for name in nested
    }
    reason = when(isnull("record"), "not_one_json_object")
    for name, has_valid_type in type_checks.items():
        is_present = isnotnull(name) & ~is_variant_null(name)
        reason = reason.when(is_present & ~has_valid_type, f"bad_{name}")
    reason = reason.when(
        ifnull(col("typed")[ID_COLUMN[entity]], lit("")) == "", "missing_id"
    )
    return typed_df.withColumn("reason", reason).select(
        "typed.*",
        "line_id",
        "reason",
        when(isnotnull("reason"), col("line")).alias("line"),
    )


def count_line_outcomes(parsed_df: DataFrame, entity: str) -> DataFrame:
    """Count parsed ``lines`` by ``outcome``: stored, superseded or a rejection reason."""
    accepted_id = when(isnull("reason"), col(ID_COLUMN[entity]))
    counts_df = parsed_df.groupBy("reason").agg(
        count("*").alias("lines"), count_distinct(accepted_id).alias("ids")
    )
    drop_reason = ifnull("reason", lit("superseded"))
    outcomes = create_map(lit("stored"), "ids", drop_reason, col("lines") - col("ids"))
    return counts_df.select(explode(outcomes).alias("outcome", "lines")).filter(
        "lines > 0"
    )
