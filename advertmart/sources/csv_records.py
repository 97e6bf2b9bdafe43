"""Read numbered records from CSV files with differing schemas.

Spark's CSV source maps columns by position, provides no row numbers, rewrites line endings inside
quoted fields and, in multiline mode, reads each file in a single task. This module instead reads
lines with the text source, which splits large files across tasks, and assembles them into records.

Unless it is the first in its file, a block of lines may or may not start inside a quoted field.
Each block is parsed for both cases, and a window over one row per block resolves the actual start
state. A single join attaches that state and the file's header to the text. As long as Spark can
broadcast the block metadata, only a record or two at each block boundary is shuffled, because the
two parse states converge quickly.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmart.filesystem import append_parquet, read_or_empty
from advertmart.scratch import materialize, new_scratch_path
from advertmart.sources.files import to_source_path, scan_in_batches

# RFC 4180. A quote is special only at the start of a field; an unclosed quote consumes the rest.
_FIELD = r'(?>"[^"]*+"?)*+[^,]*+'
_CLOSED_FIELD = r'(?>"[^"]*+")*+(?!")[^,]*+'
_CLOSED_FIELDS = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"

# The count of records started so far in the block, and whether a fragment starts and ends in quotes.
_PARSE_STATE_SCHEMA = (
    "struct<records: bigint, starts_inside: boolean, ends_inside: boolean>"
)
_FRAGMENT_SCHEMA = f"""
    file string, split bigint, block bigint, place bigint, is_last boolean, text binary,
    if_outside {_PARSE_STATE_SCHEMA}, if_inside {_PARSE_STATE_SCHEMA}"""
_BLOCK_KEY = ["turn", "block"]
_MAY_BE_HEADER = "if_outside.records <= 1 OR if_inside.records = 0"
_MAY_BE_PARTIAL = """if_outside.starts_inside OR if_outside.ends_inside
    OR if_inside.starts_inside OR if_inside.ends_inside"""
_CONCAT_FRAGMENTS_SQL = r"array_join(sort_array(collect_list(struct(split, place, text))).text, '\n') AS text"


def read_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings from every record in ``files``, with a 1-based ``row_in_file``.

    ``files`` must have a ``path`` column; its other columns are passed through to the records.
    Fields are mapped by each file's header: missing columns are null and extra ones are ignored.
    A byte-order mark and empty lines between records are skipped. An unclosed quote consumes the
    rest of its file, except for the final line ending.
    """
    records = _read_records_with_header(
        files, partial(_find_column_indices, columns)
    ).where("row_in_file > 0")
    values = (
        _unquote(F.expr(f"get(fields, header[{index}])")).alias(name)
        for index, name in enumerate(columns)
    )
    return records.select(*files.drop("path").columns, "row_in_file", *values)


def profile_records(files: DataFrame) -> DataFrame:
    """Profile each record and the header (row 0) for issues that ``read_records`` ignores.

    ``surplus_fields`` is the record's field count minus the header's, ``is_open`` flags an unclosed
    final quote, and ``is_utf8`` flags valid UTF-8. Header rows also list their column ``names``.
    """
    last_field = F.element_at("fields", -1)
    return _read_records_with_header(files, F.size).select(
        *files.drop("path").columns,
        "row_in_file",
        F.expr("size(fields) - header AS surplus_fields"),
        (~last_field.rlike(rf"\A{_CLOSED_FIELD}\z")).alias("is_open"),
        F.is_valid_utf8("text").alias("is_utf8"),
        F.when(F.col("row_in_file") == 0, F.transform("fields", _unquote)).alias(
            "names"
        ),
    )


def _read_records_with_header(
    files: DataFrame, header_fn: Callable[[Column], Column]
) -> DataFrame:
    """Read records with a ``header`` column: ``header_fn`` applied to their file's column names."""
    fragments = _materialize_fragments(files)
    start_states = materialize(_resolve_block_start_states(fragments))
    headers = (
        _assign_fragments_to_records(fragments.where(_MAY_BE_HEADER), start_states)
        .where("row_in_file = 0")
        .groupBy("file")
        .agg(F.expr(_CONCAT_FRAGMENTS_SQL))
        .select(
            "file", F.transform(_split_fields(F.col("text")), _unquote).alias("names")
        )
        .select("file", header_fn(F.col("names")).alias("header"))
    )
    file_headers = headers.join(
        files, to_source_path(F.col("file")) == F.col("path"), "left"
    )
    unlisted_error = F.raise_error(
        F.concat(F.lit("not listed under its full path: "), "file")
    )
    metadata = file_headers.withColumn("path", F.coalesce("path", unlisted_error))
    return _assemble_records(
        fragments, materialize(start_states.join(metadata, "file")).drop("path")
    )


def _materialize_fragments(files: DataFrame) -> DataFrame:
    """Materialize the record fragments of any number of ``files`` into one scratch table."""
    spark = files.sparkSession
    table_path = new_scratch_path(files.sparkSession)
    for batch_index, lines in enumerate(scan_in_batches(files, "text", lineSep="\n")):
        fragments = _add_quote_flags(lines).mapInArrow(
            _merge_lines_into_fragments, _FRAGMENT_SCHEMA
        )
        append_parquet(fragments.withColumn("turn", F.lit(batch_index)), table_path)
    return read_or_empty(spark, table_path, f"{_FRAGMENT_SCHEMA}, turn int")


def _add_quote_flags(lines: DataFrame) -> DataFrame:
    """Flag lines that end in quotes if they start outside (``opens``) or inside (``stays_open``)."""
    has_quote = lines.value.contains('"')
    return lines.select(
        "file",
        "split",
        F.monotonically_increasing_id().alias("place"),
        lines.value.cast("binary").alias("text"),
        lines.value.isin("", "\r").alias("is_empty"),
        (has_quote & ~lines.value.rlike(rf"\A{_CLOSED_FIELDS}")).alias("opens"),
        (~has_quote | ~lines.value.rlike(rf'\A[^"]*+"{_CLOSED_FIELDS}')).alias(
            "stays_open"
        ),
    )


def _assign_fragments_to_records(fragments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each fragment its ``row_in_file`` and flag partial records with ``is_part``."""
    return (
        fragments.join(blocks.drop("file"), _BLOCK_KEY, "left")
        .withColumn("reading", F.expr("IF(is_inside, if_inside, if_outside)"))
        .selectExpr(
            "* EXCEPT (text)",
            "string(text) AS text",
            "records_before + reading.records - 1 AS row_in_file",
            "reading.starts_inside OR reading.ends_inside AS is_part",
        )
        .where(r"is_part OR text NOT IN ('', '\r')")
    )


def _assemble_records(fragments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assemble records with ``file``, ``row_in_file``, ``text`` and still-quoted ``fields``.

    The header is row 0. Columns of ``blocks`` that do not come from ``_resolve_block_start_states``
    are file metadata and are passed through.
    """
    key = [
        *blocks.drop(*_BLOCK_KEY, "is_inside", "records_before").columns,
        "row_in_file",
    ]
    assigned = _assign_fragments_to_records(fragments, blocks)
    merged = (
        assigned.where(_MAY_BE_PARTIAL)
        .where("is_part")
        .groupBy(*key)
        .agg(F.expr(_CONCAT_FRAGMENTS_SQL))
    )
    records = assigned.where("NOT is_part").select(*key, "text").union(merged)
    return records.withColumn("fields", _split_fields(F.col("text")))


def _merge_lines_into_fragments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent lines into a fragment if they share a record under both block start states.

    A block is the lines of one file split within one Arrow batch.
    """
    continued_file = None
    for batch in filter(len, batches):
        lines = batch.drop_columns("text").to_pandas()
        in_first_block = (lines.split == 0) & (lines.file != continued_file)
        continued_file = lines.file.iat[-1] if lines.split.iat[-1] == 0 else None
        starts_block = (lines.file != lines.file.shift()) | (
            lines.split != lines.split.shift()
        )
        block = starts_block.cumsum()
        # Some lines end in the same quote state from either start state. The rest keep or toggle it.
        converges = lines.opens == lines.stays_open
        from_outside = (
            lines.opens.groupby((starts_block | converges).cumsum()).cumsum() % 2 == 1
        )
        from_inside = from_outside ^ ~(
            in_first_block | converges.groupby(block).cummax()
        )

        parse_states, is_continuation = {}, ~starts_block
        for name, ends_inside in {
            "if_outside": from_outside,
            "if_inside": from_inside,
        }.items():
            starts_inside = ends_inside.groupby(block).shift(
                fill_value=name == "if_inside"
            )
            starts_inside &= ~(starts_block & in_first_block)
            record_counts = (~starts_inside & ~lines.is_empty).groupby(block).cumsum()
            parse_states[name] = (
                record_counts.values,
                starts_inside.values,
                ends_inside.values,
            )
            is_continuation &= starts_inside

        offsets = np.append(np.flatnonzero(~is_continuation), len(batch)).astype(
            np.int32
        )
        first, last = offsets[:-1], offsets[1:] - 1
        fragments = {
            "file": batch["file"].take(first),
            "split": batch["split"].take(first),
            "block": lines.place.groupby(block).transform("first").values[first],
            "place": batch["place"].take(first),
            "is_last": starts_block.shift(-1, fill_value=True).values[last],
            "text": pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["text"]), b"\n"
            ),
        }
        for name, (record_counts, starts_inside, ends_inside) in parse_states.items():
            values = record_counts[first], starts_inside[first], ends_inside[last]
            fields = ["records", "starts_inside", "ends_inside"]
            fragments[name] = pa.StructArray.from_arrays(values, fields)
        yield pa.record_batch(fragments)


def _resolve_block_start_states(fragments: DataFrame) -> DataFrame:
    """Determine whether each block starts inside quotes and how many records start before it."""
    file_window = Window.partitionBy("file").orderBy("split", "block")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.count_if("if_outside.ends_inside").over(preceding)
    converges = F.expr("if_outside.ends_inside = if_inside.ends_inside")
    stale_toggles = F.coalesce(
        F.max(F.when(converges, F.col("swaps"))).over(preceding), F.lit(0)
    )
    record_count = F.sum(F.expr("IF(is_inside, if_inside, if_outside).records")).over(
        preceding
    )
    return (
        fragments.where("is_last")
        .withColumn("swaps", toggle_count)
        .withColumn("is_inside", (F.col("swaps") - stale_toggles) % 2 == 1)
        .withColumn("records_before", F.coalesce(record_count, F.lit(0)))
        .select(*_BLOCK_KEY, "file", "is_inside", "records_before")
    )


def _split_fields(record: Column) -> Column:
    without_trailing_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    )
    text = F.concat(F.lit(","), without_trailing_cr.otherwise(record))
    return F.regexp_extract_all(text, F.lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"("?)', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _find_column_indices(columns: Sequence[str], names: Column) -> Column:
    """Return the 0-based index of each column in the header's ``names``, or -1 if it is missing."""
    requested = F.lit(list(columns))
    return F.transform(
        requested, lambda name: F.array_position(names, name).cast("int") - 1
    )
