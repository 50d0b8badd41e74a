"""Sources of raw log lines and of agent-shipped JSON events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.columns import strip_ws

# The normalised event record that agents ship and the ingestion job writes.
EVENT_FIELDS = [
    ("timestamp", T.StringType()),
    ("hostname", T.StringType()),
    ("ip", T.StringType()),
    ("user", T.StringType()),
    ("process", T.StringType()),
    ("pid", T.StringType()),
    ("message", T.StringType()),
    ("severity", T.IntegerType()),
    ("severity_label", T.StringType()),
    ("format", T.StringType()),
    ("raw", T.StringType()),
    ("parsed_at", T.StringType()),
    ("tags", T.ArrayType(T.StringType())),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]


def _valid_text(col: Column) -> Column:
    """Replace byte sequences that are not UTF-8 with U+FFFD."""
    return F.make_valid_utf8(col)


def read_log_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Repair, strip and keep the non-blank lines of any table or stream of text.

    ``lines`` needs a string column ``value_col``; every other column (line id,
    arrival time, collector) passes through.  The value is replaced by its
    stripped text and rows that are empty after stripping are dropped.
    """
    stripped = strip_ws(_valid_text(F.col(value_col)))
    return lines.withColumn(value_col, stripped).filter(F.length(F.col(value_col)) > 0)


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from text files, with a line id stable for a given set of files."""
    df = spark.read.option("wholetext", "false").text(path)
    return df.select(F.monotonically_increasing_id().alias("line_id"), "value")


def spread(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``df`` dealt over ``partitions`` by ``key``; as it was scanned if no number is given.

    Worth a shuffle only where one unsplittable file would leave parsing to a
    single task.
    """
    return df.repartition(partitions, key) if partitions else df


#: Closes a body for parsing: only a body that is one whole JSON value leaves this field readable.
_END = "body ends here"
_PARSED = T.StructType([T.StructField("body", EVENT_SCHEMA), T.StructField(_END, T.IntegerType())])
#: A number with a fraction or an exponent where a field's value may stand.
_DECIMAL = r'"\s*:\s*-?[0-9]+[.eE]'
#: Everything up to a number outside strings, and the number.
_NUMBER = r"""(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)"""


def parse_event_bodies(records: DataFrame, body_col: str = "body", prefix: str = "") -> DataFrame:
    """Add ``is_event`` and the 13 event fields of each JSON text, each name after ``prefix``.

    A text that is not one JSON object is no event and has NULL fields.  Missing
    fields and JSON null give NULL; a number in a string field keeps its text,
    so ``1.50`` stays ``1.50``; a non-integer severity and tags that are not an
    array of strings give NULL.

    Each text is parsed once, behind a generator that keeps the optimiser from
    repeating the parse for every field.  Only texts with a decimal number, which
    the parser would rewrite, and tags that look like other values than strings
    are read a second time.
    """
    body, options = F.col(body_col), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    closed = lambda text: F.from_json(F.concat(F.lit('{"body":'), text, F.lit(f',"{_END}":1}}')), _PARSED, options)
    quoted = F.when(body.rlike(_DECIMAL), closed(F.regexp_replace(body, _NUMBER, '$1"$2"')))
    once = F.explode(F.array(F.struct(closed(body).alias("whole"), quoted["body"].alias("quoted"))))
    whole, exact = F.col("_parsed.whole"), F.col("_parsed.quoted")
    event, is_event = whole["body"], whole["body"].isNotNull() & whole[_END].isNotNull()

    def field(name: str, kind: T.DataType) -> Column:
        if name == "tags":
            other = F.exists(event[name], lambda tag: tag.rlike(r"^(-?[0-9]|true$|false$|[\[{])"))
            found = F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), "$.tags", "variant"))
            return F.when(~F.coalesce(other, F.lit(False)) | (found == "ARRAY<STRING>"), event[name])
        if isinstance(kind, T.StringType):
            return F.when(exact[name].rlike(r"^-?[0-9]+[.eE]"), exact[name]).otherwise(event[name])
        return event[name]

    fields = [F.when(is_event, field(name, kind)).alias(prefix + name) for name, kind in EVENT_FIELDS]
    parsed = records.select(*records.columns, once.alias("_parsed"))
    return parsed.select(*records.columns, F.coalesce(is_event, F.lit(False)).alias(prefix + "is_event"), *fields)


def read_events_json(records: DataFrame, body_col: str = "body") -> DataFrame:
    """Expand a table or stream of JSON bodies into the 13 event columns.

    Other input columns (record id, shipping time) pass through; the body
    column is replaced by the fields.  Malformed bodies give rows of NULLs.
    """
    keep = [c for c in records.columns if c != body_col]
    parsed = parse_event_bodies(records, body_col, "_event_")
    return parsed.select(*keep, *[F.col(f"_event_{c}").alias(c) for c in EVENT_COLUMNS])


def read_events_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines event files with the declared schema, never an inferred one."""
    return spark.read.schema(EVENT_SCHEMA).option("mode", "PERMISSIVE").json(path)
