"""The CSV dialect used by the extracts, and two readers that map columns by position.

Each file has one header line. Fields may be double-quoted, with embedded quotes escaped by
doubling. Backslashes are literal, whitespace is not trimmed, and empty fields are null.

``read_csv`` reads the library's own files with Spark's CSV reader and fails on a malformed record.
External files are split into numbered records, which ``parse_records`` validates individually, so
that an invalid file can be identified and rejected while the others load.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.text import (
    capitalize_boolean,
    empty_to_null,
    is_full_match,
    parse_as,
)
from starplay.operators.joins import look_up
from starplay.operators.ordered import OrderedGroups
from starplay.schemas import (
    STAGING_PBP,
    STAGING_PLAYERS,
    STAGING_SCHEDULE,
    STAGING_TEAMS,
    TRICODE_LENGTH,
    Table,
)
from starplay.session import checkpoint

# Source directory, or object key prefix, for each staging table.
FOLDERS = {
    STAGING_PBP: "PlayByPlay",
    STAGING_SCHEDULE: "Schedule",
    STAGING_PLAYERS: "Players",
    STAGING_TEAMS: "Teams",
}

_FILE_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "lineSep": "\n",
}

# A quote opens a quoted field only at the start of the field. All quantifiers that repeat are
# possessive, so matching takes linear time and constant stack space regardless of field length.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|(?<![^,\n]){_OPEN_QUOTED_FIELD_PATTERN}"?|"|\r(?!\n))++'
)
_COMPLETE_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+'

_CAST_ERROR_LABELS = {"int": "integer", "date": "date", "boolean": "boolean"}


def _build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in columns)


def write_csv(df: DataFrame, directory: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``directory`` with ``df`` as CSV, partitioned by the ``partition_by`` columns."""

    def format_field(name: str, data_type: str) -> Column:
        text = F.col(name).cast("string")
        return (
            capitalize_boolean(text) if data_type == "boolean" else empty_to_null(text)
        )

    fields = {
        name: format_field(name, data_type)
        for name, data_type in df.dtypes
        if name not in partition_by
    }
    writer = df.withColumns(fields).write.partitionBy(*partition_by)
    writer.options(partitionOverwriteMode="static", **_FILE_OPTIONS).csv(
        directory, mode="overwrite"
    )


def read_csv(
    spark: SparkSession,
    directory: str,
    columns: Mapping[str, str],
    lenient: Collection[str] = (),
) -> DataFrame:
    """Read all CSV files under a directory into typed columns, ignoring header names.

    ``columns`` lists the fields by position, followed by any partition columns. A malformed record
    fails the job, except that an invalid value in a ``lenient`` column becomes null.
    """

    def cast_column(name: str, data_type: str) -> Column:
        raw_value = F.col(name)
        if data_type == "string":
            return raw_value
        value = parse_as(raw_value, data_type)
        if name not in lenient:
            error_message = F.concat(
                F.lit(f"Column {name} needs type {data_type}, but got: "), raw_value
            )
            value = F.coalesce(
                value, F.when(raw_value != "", F.raise_error(error_message))
            )
        return value.alias(name)

    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_FILE_OPTIONS)
    raw_df = reader.csv(directory, _build_string_schema(columns))
    return raw_df.select(
        *(cast_column(name, data_type) for name, data_type in columns.items())
    )


def _strip_header(body: Column) -> Column:
    return F.coalesce(F.get(F.split(body, "\n", 2), 1), F.lit(""))


def extract_first_record(body: Column) -> Column:
    """Return the first record after the header line, or an empty string if there is none."""
    return F.regexp_extract(_strip_header(body), _RECORD_PATTERN, 0)


def split_objects_into_records(objects_df: DataFrame) -> DataFrame:
    """Split the full file contents in ``body`` into records, without a shuffle.

    Returns ``object_key``, ``record_no`` (1-based, skipping empty lines) and ``record``.
    """
    records = F.regexp_extract_all(
        _strip_header(F.col("body")), F.lit(_RECORD_PATTERN), 0
    )
    records_df = objects_df.select(
        "object_key", F.posexplode(records).alias("index", "record")
    )
    return records_df.select(
        "object_key", (F.col("index") + 1).alias("record_no"), "record"
    )


def _number_records(lines_df: DataFrame) -> DataFrame:
    """Assign ``line_no`` and ``record_no``, and flag lines that begin or end inside quotes.

    The quote state depends on all preceding lines, but each line either preserves it, toggles it,
    or resets it to a fixed value. The state therefore follows from the last reset and the number of
    toggles since, and these running values can be computed in parallel across a file's splits.
    """
    line = F.col("line")
    open_quote_pattern = f"(?:{_COMPLETE_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}"
    line_flags = {
        "opens": line.contains('"') & is_full_match(line, open_quote_pattern),
        "stays_open": ~line.contains('"')
        | is_full_match(F.concat(F.lit('"'), line), open_quote_pattern),
        "is_empty": line.isin("", "\r"),
    }
    toggle = F.expr("int(opens AND NOT stays_open)")
    reset_state = F.expr(
        "CASE WHEN line_no = 1 THEN 0 WHEN opens = stays_open THEN int(opens) END"
    )
    begins_quoted = F.pmod(F.col("base") + F.col("swaps") - toggle, F.lit(2)) == 1
    is_record_start = (F.col("line_no") > 1) & ~begins_quoted & ~F.col("is_empty")
    numbered_lines = (
        OrderedGroups.split(
            lines_df.withColumns(line_flags), ["object_key"], ["position"]
        )
        .running_sums(line_no=F.lit(1), swaps=toggle)
        .last_before("base", reset_state - F.col("swaps"))
        .running_sums(record_no=is_record_start.cast("int"))
    )
    return numbered_lines.rows.filter(is_record_start | begins_quoted).select(
        "object_key",
        F.col("record_no").cast("int"),
        "line_no",
        "line",
        begins_quoted.alias("begins_quoted"),
        F.when(begins_quoted, F.col("stays_open"))
        .otherwise(F.col("opens"))
        .alias("ends_quoted"),
    )


def assemble_records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Assemble numbered records from each ``line`` and its ``position`` within ``object_key``.

    Returns the same columns as ``split_objects_into_records``, but supports files of any size.
    """
    stripped_line = F.regexp_replace("line", r"\r\z", "")
    text = (
        F.when(F.col("ends_quoted"), F.col("line"))
        .otherwise(stripped_line)
        .alias("record")
    )
    numbered_df = checkpoint(_number_records(lines_df))
    record_keys = ["object_key", "record_no"]
    single_line_df = numbered_df.filter("NOT begins_quoted AND NOT ends_quoted").select(
        *record_keys, text
    )
    # An unclosed quote consumes the rest of the file. Its first line is enough to report the error.
    closed_keys_df = numbered_df.filter("begins_quoted AND NOT ends_quoted").select(
        *record_keys
    )
    continuation_df = look_up(
        numbered_df.filter("begins_quoted"), closed_keys_df, record_keys, "left_semi"
    )
    multiline_df = numbered_df.filter("NOT begins_quoted AND ends_quoted").unionByName(
        continuation_df
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_no", text)))["record"]
    return single_line_df.union(
        multiline_df.groupBy(*record_keys).agg(F.array_join(sorted_lines, "\n"))
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of strings, or return null if it has an unclosed quote.

    A field with text after its closing quote is kept verbatim.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & is_full_match(
            field, f'{_OPEN_QUOTED_FIELD_PATTERN}"'
        )
        return F.when(is_quoted, unescaped).otherwise(field)

    terminated_record = F.concat(record, F.lit(","))
    raw_fields = F.regexp_extract_all(
        terminated_record, F.lit(f"({_COMPLETE_FIELD_PATTERN}),")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_full_match(terminated_record, f"(?:{_COMPLETE_FIELD_PATTERN},)++"),
        F.transform(raw_fields, unquote),
    )


def _record_error(table: Table) -> Column:
    has_wrong_field_count = ~F.array_size("texts").eqNullSafe(len(table.columns))
    errors = [F.when(has_wrong_field_count, "field_count")]
    for index, (name, data_type) in enumerate(table.columns.items()):
        text = F.get("texts", index)
        if data_type in _CAST_ERROR_LABELS:
            errors.append(
                F.when(
                    (text != "") & parse_as(text, data_type).isNull(),
                    _CAST_ERROR_LABELS[data_type],
                )
            )
        if name == "tricode":
            errors.append(F.when(F.length(text) > TRICODE_LENGTH, "length"))
    return F.coalesce(*errors)


def parse_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse numbered records into the typed columns of a staging table, without a shuffle.

    The result also includes ``object_key``, ``record_no`` and ``fault``, which is null or one of
    field_count, integer, date, boolean and length.
    """
    # The generator stops Spark from inlining the parse expression into every downstream filter.
    fields_df = records_df.withColumn(
        "texts", F.explode(F.array(split_fields(F.col("record"))))
    )
    typed_columns = (
        parse_as(F.get("texts", index), data_type).alias(name)
        for index, (name, data_type) in enumerate(table.columns.items())
    )
    return fields_df.select(
        "object_key", "record_no", *typed_columns, _record_error(table).alias("fault")
    )
