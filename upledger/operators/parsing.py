"""From log lines of the form ``rec machine type start end`` to typed up intervals.

The two logs are read under different rules, each a chain of the small steps below:

=============  ==================================  ================================
               ``strict_intervals`` (numeric ids)  ``lenient_intervals`` (names)
=============  ==================================  ================================
separator      every white-space character         runs of white space
machine        an integer, so 7 and 007 are one    the token, verbatim
bad machine    fatal, whatever the type            does not arise
bad time       fatal                               the interval adds nothing
indented line  fatal                               fatal
=============  ==================================  ================================

No step raises. A line that must stop a job stays in the frame with its reason in the ``fatal``
column, and the caller chooses between ``fail_on_fatal``, ``without_fatal`` and ``only_fatal``.
Columns of the input, such as the file name, pass through every step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    rtrim,
    split,
    struct,
    try_subtract,
    when,
)

from upledger.functions.numbers import fits_bigint, parse_integer

# Log format: field order, separators, comment prefix and up event type.
FIELDS = ("rec", "machine", "event_type", "start_raw", "end_raw")
WHITE_SPACE = " \t\n\x0b\f\r"
COMMENT_PREFIX = "#"
UP_EVENT_TYPE = "1"

INDENTED = "indented"
BAD_MACHINE = "bad_machine"
BAD_TIME = "bad_time"
OVERFLOW = "overflow"


def parse_single_space(lines: DataFrame) -> DataFrame:
    """Parse the five fields, splitting on each whitespace character and keeping empty fields."""
    return _with_fields(lines, r"\s")


def parse_space_runs(lines: DataFrame) -> DataFrame:
    """Parse the five fields, splitting on runs of whitespace."""
    return _with_fields(lines, r"\s+")


def is_short() -> Column:
    """Return whether a parsed line has fewer than five fields, which includes blank lines."""
    return col("end_raw").isNull()


def is_indented() -> Column:
    """Return whether a parsed line has at least five fields and starts with whitespace."""
    return ~is_short() & (col("rec") == "")


def is_comment() -> Column:
    """Return whether a parsed line starts with the comment prefix."""
    return col("rec").startswith(COMMENT_PREFIX)


def is_up() -> Column:
    """Return whether the event type is exactly ``1``; ``01`` and ``1.0`` do not match."""
    return col("event_type") == UP_EVENT_TYPE


def drop_short_records(fields: DataFrame) -> DataFrame:
    """Drop lines with fewer than five fields."""
    return fields.filter(~is_short())


def drop_comments(fields: DataFrame) -> DataFrame:
    """Drop comments and flag indented lines as ``fatal``, since their fields are misaligned."""
    return fields.filter(~is_comment()).withColumn(
        "fatal", when(is_indented(), INDENTED)
    )


def with_numeric_machine(records: DataFrame) -> DataFrame:
    """Parse ``machine`` as a bigint, flagging invalid values as fatal."""
    parsed = _with_columns_evaluated_once(records, machine_id=parse_integer("machine"))
    return (
        _mark_fatal(parsed, col("machine_id").isNull(), BAD_MACHINE)
        .withColumn("machine", col("machine_id"))
        .drop("machine_id")
    )


def filter_up_events(records: DataFrame) -> DataFrame:
    """Keep up events, plus fatal lines of any event type."""
    return records.filter(is_up() | col("fatal").isNotNull())


def parse_times_lenient(records: DataFrame) -> DataFrame:
    """Add ``start_s`` and ``end_s`` as doubles, setting both to null if either is invalid.

    A timestamp is valid if it is a finite number within bigint range. Rows with invalid timestamps
    are kept because their machine still counts as having been up.
    """
    parsed = _with_columns_evaluated_once(
        records,
        start_s=col("start_raw").try_cast("double"),
        end_s=col("end_raw").try_cast("double"),
    )
    is_valid = fits_bigint("start_s") & fits_bigint("end_s")
    return parsed.withColumns(
        {name: when(is_valid, col(name)) for name in ("start_s", "end_s")}
    )


def parse_times_checked(records: DataFrame) -> DataFrame:
    """Add ``start_s`` and ``end_s`` as doubles, flagging invalid timestamps as fatal."""
    return _mark_fatal(parse_times_lenient(records), col("start_s").isNull(), BAD_TIME)


def strict_times(records: DataFrame) -> DataFrame:
    """Add ``start_s`` and ``end_s`` as whole seconds, flagging invalid timestamps as fatal."""
    bigint_cols = {name: col(name).cast("bigint") for name in ("start_s", "end_s")}
    return parse_times_checked(records).withColumns(bigint_cols)


def flag_length_overflow(intervals: DataFrame) -> DataFrame:
    """Flag intervals whose duration overflows bigint as fatal and set their timestamps to null."""
    duration = try_subtract("end_s", "start_s")
    is_bigint = dict(intervals.dtypes)["start_s"] == "bigint"
    in_range = duration.isNotNull() if is_bigint else fits_bigint(duration)
    flagged = _mark_fatal(intervals, col("start_s").isNotNull() & ~in_range, OVERFLOW)
    return flagged.withColumns(
        {name: when(in_range, col(name)) for name in ("start_s", "end_s")}
    )


def intervals_by_id(lines: DataFrame) -> DataFrame:
    """Extract up events from a numeric-ID log, leaving timestamps as strings."""
    return (
        parse_single_space(lines)
        .transform(drop_short_records)
        .transform(drop_comments)
        .transform(with_numeric_machine)
        .transform(filter_up_events)
    )


def intervals_by_name(lines: DataFrame) -> DataFrame:
    """Extract up events from a machine-name log, leaving timestamps as strings."""
    return (
        parse_space_runs(lines)
        .transform(drop_short_records)
        .transform(drop_comments)
        .transform(filter_up_events)
    )


def strict_intervals(lines: DataFrame) -> DataFrame:
    """Parse a numeric-ID log into uptime intervals in whole seconds, keeping fatal lines."""
    return strict_times(intervals_by_id(lines))


def lenient_intervals(lines: DataFrame) -> DataFrame:
    """Parse a machine-name log into uptime intervals in fractional seconds, keeping fatal lines."""
    return parse_times_lenient(intervals_by_name(lines))


def valid_named_intervals(lines: DataFrame) -> DataFrame:
    """Parse a machine-name log, keeping only non-fatal uptime intervals with valid timestamps."""
    return drop_fatal(lenient_intervals(lines)).filter(col("start_s").isNotNull())


def drop_fatal(records: DataFrame) -> DataFrame:
    """Drop fatal lines and the ``fatal`` column."""
    return records.filter(col("fatal").isNull()).drop("fatal")


def filter_fatal(records: DataFrame) -> DataFrame:
    """Return only fatal lines, with ``fatal`` renamed to ``reason``."""
    return records.filter(col("fatal").isNotNull()).withColumnRenamed("fatal", "reason")


def fail_on_fatal(records: DataFrame) -> DataFrame:
    """Add a lazily evaluated check that raises on a fatal line and reports its source file."""
    message = format_string("fatal line (%s) in %s: %s", "fatal", "file_name", "line")
    return records.filter(
        when(col("fatal").isNull(), True).otherwise(raise_error(message))
    )


def _with_fields(lines: DataFrame, separator: str) -> DataFrame:
    """Extract the five fields, with null for missing ones. Any remaining text is not split."""
    trimmed = rtrim("line", lit(WHITE_SPACE))
    tokenized = _with_columns_evaluated_once(
        lines, tokens=split(trimmed, separator, len(FIELDS) + 1)
    )
    fields = {name: get("tokens", position) for position, name in enumerate(FIELDS)}
    return tokenized.withColumns(fields).drop("tokens")


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown would inline a plain projection into every filter that references it.
    Pushdown stops at a generator, so the columns are produced by a single-row generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def _mark_fatal(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    return records.withColumn("fatal", coalesce("fatal", when(condition, reason)))
