"""Parse response bodies and flatten their arrays into rows, entirely inside the JVM."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json_values as js
from feedlake.session import configure_session

HTTP_OK = 200

# Spark's JSON parser rejects a document if any string, nesting depth or number in it exceeds these limits.
MAX_STRING_CHARS = 20_000_000
MAX_NESTING = 999
MAX_NUMBER_DIGITS = 1000
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


@dataclass(frozen=True)
class Field:
    """An output column, defined by a dotted, case-sensitive JSON path and a conversion function.

    ``up`` is the number of array levels above the record, so 1 reads from the parent element.
    """

    name: str
    path: str
    convert: Callable[[Column], Column] = js.text
    up: int = 0


@dataclass(frozen=True)
class Layout:
    """A specification for flattening a JSON document into rows.

    ``arrays`` lists the paths of the nested arrays to explode, each relative to an element of the previous
    array. An empty path means that the document itself is the array. No field may be nested in another field.
    """

    fields: tuple[Field, ...]
    arrays: tuple[str, ...] = ("",)

    def with_real_nulls(self) -> Layout:
        """Return a copy that produces nulls instead of '' for missing keys and 'None' for JSON nulls."""
        fields = [
            replace(f, convert=js.text_or_null) if f.convert is js.text else f
            for f in self.fields
        ]
        return replace(self, fields=tuple(fields))

    def without(self, *names: str) -> Layout:
        """Return a copy without the named fields."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.name not in names)
        )

    def levels(self) -> list[tuple[str, list[Field]]]:
        """Return each array's path, outermost first, with the fields read from its elements."""
        max_depth = len(self.arrays) - 1
        return [
            (path, [f for f in self.fields if f.up == max_depth - depth])
            for depth, path in enumerate(self.arrays)
        ]

    def shape(self) -> str:
        """Return the document's Spark type, pruned to the paths that are read, with a variant for each value."""
        inner_types = {}
        for path, fields in reversed(self.levels()):
            inner_types = {
                path: f"array<{_build_nested_schema({f.path: 'variant' for f in fields} | inner_types)}>"
            }
        return _build_nested_schema(inner_types)

    def read(self, element: Column) -> Column:
        """Extract the fields of one array element as a struct. Only for layouts with a single array."""
        record = element.try_cast(
            _build_nested_schema({f.path: "variant" for f in self.fields})
        )
        return F.struct(
            *[f.convert(_follow(record, f.path)).alias(f.name) for f in self.fields]
        )


def parse_bodies(df: DataFrame) -> DataFrame:
    """Add ``document``, to be read with ``document_as``. It is null unless ``body`` is exactly one JSON value."""
    configure_session(df.sparkSession)
    # Spark's parser ignores anything after the first value, so parse the body as the first element
    # of an array, where trailing text either fails to parse or displaces the final sentinel. The
    # sentinel is a hash of the body, so the body can't contain it.
    wrapped = F.expr(
        "try_parse_json(concat('[', body, ',', string(xxhash64(body)), ']'))"
    )
    is_single_value = F.expr(
        "try_variant_get(document, '$[1]', 'bigint') = xxhash64(body) AND try_variant_get(document, '$[2]') IS NULL"
    )
    # The generator ensures the body is parsed once; a projection would be inlined into each filter.
    parsed = df.withColumn("document", F.explode(F.array(wrapped)))
    return parsed.withColumn("document", F.when(is_single_value, F.col("document")))


def document_as(data_type: str) -> Column:
    """Cast the parsed body to ``data_type``. Parts that don't match the type become null.

    Values read as variants are copied, so request variants only for leaf fields.
    """
    return F.try_variant_get("document", "$[0]", data_type)


def document_is(json_type: str) -> Column:
    """Check whether the parsed body has the given JSON type, either 'array' or 'object'."""
    return document_as(
        {"array": js.ANY_ARRAY, "object": js.ANY_OBJECT}[json_type]
    ).isNotNull()


def parse_ok_responses(responses: DataFrame) -> DataFrame:
    """Filter to HTTP 200 responses and parse their bodies."""
    return parse_bodies(responses.filter(F.col("status") == HTTP_OK))


def filter_array_responses(responses: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses whose body is a JSON array."""
    return parse_ok_responses(responses).filter(document_is("array")).drop("document")


def body_error_reason(expected_type: str = "array") -> Column:
    """Return the error reason for a body that is malformed or has the wrong JSON type, or null if it is valid."""
    return F.when(F.col("document").isNull(), "malformed_json").when(
        ~document_is(expected_type), f"not_{expected_type}"
    )


def validate_responses(responses: DataFrame, expected_type: str = "array") -> DataFrame:
    """Add ``document`` and ``problem``, which holds the failure reason, or null for a valid response."""
    status = F.col("status")
    problem = F.when(status.isNull(), "request_failed").when(
        status != HTTP_OK, "http_error"
    )
    return parse_bodies(responses).withColumn(
        "problem", problem.otherwise(body_error_reason(expected_type))
    )


def flatten(
    parsed: DataFrame,
    layout: Layout,
    keep: Sequence[Column | str] = (),
    *,
    objects_only: bool = True,
) -> DataFrame:
    """Explode the layout's arrays into one row per object, preserving duplicates.

    The result has the ``keep`` columns followed by the layout's fields. ``keep`` may include
    ``element_index``, the object's 1-based position in its array. Non-object elements are dropped,
    or treated as empty objects if ``objects_only`` is false.
    """
    df, container = parsed, document_as(layout.shape())
    for depth, (path, fields) in enumerate(layout.levels()):
        index_col = f"_index_{depth}"
        item_col = f"_item_{depth}"
        df = df.select(
            "*", F.posexplode(_follow(container, path)).alias(index_col, item_col)
        )
        container = F.col(item_col)
        field_exprs = {
            f"_field_{f.name}": f.convert(_follow(container, f.path)) for f in fields
        }
        if objects_only:
            df = df.filter(container.isNotNull())
        df = df.withColumns({**field_exprs, "element_index": F.col(index_col) + 1})
    return df.select(
        *keep, *[F.col(f"_field_{f.name}").alias(f.name) for f in layout.fields]
    )


def flatten_deduplicated(
    responses: DataFrame,
    layout: Layout,
    keep: Sequence[str],
    *,
    objects_only: bool = True,
) -> DataFrame:
    """Flatten and deduplicate stored HTTP 200 responses. The ``keep`` columns must identify the response.

    Deduplication runs after flattening so that only the requested fields are shuffled.
    """
    index_cols = [f"_index_{depth}" for depth in range(len(layout.arrays))]
    flattened = flatten(
        parse_ok_responses(responses),
        layout,
        [*keep, *index_cols],
        objects_only=objects_only,
    )
    return flattened.distinct().drop(*index_cols)


def count_records(layout: Layout) -> Column:
    """Count the rows that ``flatten`` would produce for a parsed body."""

    def count_nested(container: Column, array_paths: Sequence[str]) -> Column:
        if not array_paths:
            return container.isNotNull().cast("long")
        zero = F.lit(0).cast("long")
        total = F.aggregate(
            _follow(container, array_paths[0]),
            zero,
            lambda acc, item: acc + count_nested(item, array_paths[1:]),
        )
        return F.coalesce(total, zero)

    return count_nested(document_as(replace(layout, fields=()).shape()), layout.arrays)


def elements(parsed: DataFrame, *, outer: bool = False) -> DataFrame:
    """Explode array bodies into one row per ``element``, of any JSON type, with a 1-based ``element_index``.

    If ``outer`` is true, a body with no array elements produces one row in which both columns are null.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = parsed.select(
        "*", explode(document_as("array<variant>")).alias("element_index", "element")
    )
    return exploded.withColumn("element_index", F.col("element_index") + 1).drop(
        "document"
    )


def drop_null_elements(exploded: DataFrame) -> DataFrame:
    """Drop the elements that are JSON nulls."""
    return exploded.filter(~F.is_variant_null("element"))


def keep_objects(exploded: DataFrame) -> DataFrame:
    """Keep the elements that are JSON objects. Strings containing JSON don't count as objects."""
    return exploded.filter(js.is_object(F.col("element")))


def validate_elements(responses: DataFrame) -> DataFrame:
    """Explode responses that should be arrays of objects, flagging exactly what flattening would drop.

    An invalid response produces one row with ``element_index`` 0. Invalid responses and non-object elements
    get a ``reason``, with the body or element in ``offending_text``. Each body is parsed once. If a body
    may have been rejected only for its size, ``error`` names the parser limit it exceeds.
    """
    problem = F.col("problem")
    element = F.col("element")
    # Null out the body of a valid response so that it isn't copied to every exploded row.
    validated = validate_responses(responses).withColumns(
        {
            "document": F.when(problem.isNull(), F.col("document")),
            "body": F.when(problem.isNotNull(), F.col("body")),
            "error": F.coalesce(
                F.when(problem == "malformed_json", _parser_limit_error(F.col("body"))),
                "error",
            ),
        }
    )
    element_problem = F.when(F.is_variant_null(element), "null_element").when(
        ~js.is_object(element), "not_object"
    )
    details = {
        "element_index": F.coalesce("element_index", F.lit(0)),
        "reason": F.coalesce(problem, element_problem),
        "offending_text": F.coalesce(
            "body", F.when(~js.is_object(element), F.to_json(element))
        ),
    }
    exploded = elements(validated, outer=True).filter(
        problem.isNotNull() | element.isNotNull()
    )
    return exploded.withColumns(details).drop("body", "problem")


def _parser_limit_error(body: Column) -> Column:
    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    without_strings = F.regexp_replace(body, JSON_STRING, "")
    brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)
    max_depth = F.aggregate(brackets, F.lit([0, 0]).cast("array<int>"), track_depth)[1]
    has_long_number = without_strings.rlike(
        f"(?<![0-9])[0-9]{{{MAX_NUMBER_DIGITS + 1}}}"
    )
    exceeded_limit = (
        F.when(
            F.length(body) - F.length(without_strings) > MAX_STRING_CHARS,
            f"{MAX_STRING_CHARS} characters in strings",
        )
        .when(max_depth > MAX_NESTING, f"{MAX_NESTING} levels of nesting")
        .when(has_long_number, f"{MAX_NUMBER_DIGITS} digits in a number")
    )
    return F.concat(F.lit("beyond the parser's limits: over "), exceeded_limit)


def _follow(container: Column, path: str) -> Column:
    return functools.reduce(
        lambda value, key: value.getField(key),
        path.split(".") if path else (),
        container,
    )


def _build_nested_schema(types_by_path: dict[str, str]) -> str:
    """Build a nested Spark type string from a mapping of dotted paths to types."""
    if "" in types_by_path:
        if len(types_by_path) > 1:
            raise ValueError("a layout reads both a value and a part of that value")
        return types_by_path[""]
    by_key: dict[str, dict[str, str]] = {}
    for path, data_type in types_by_path.items():
        key, _, subpath = path.partition(".")
        by_key.setdefault(key, {})[subpath] = data_type
    struct_fields = ",".join(
        f"`{key}`:{_build_nested_schema(inner_types)}"
        for key, inner_types in by_key.items()
    )
    return f"struct<{struct_fields}>"
