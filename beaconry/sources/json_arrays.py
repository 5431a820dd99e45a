"""Read the elements of a JSON array in parallel, regardless of file size.

Spark reads such a file in a single task because the parser state at the start of a split is unknown: it may be inside
a string, and at any nesting depth. Here, each task divides its split into blocks and computes each block's depth delta
for both cases, starting inside or outside a string. Prefix sums over the quote counts and depth deltas then give each
block its actual start state, which is used to locate the element boundaries.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from beaconry.operators.relational import aggregate
from beaconry.shipping import ship_package
from beaconry.storage.scratch import stage, staging_area

# A single task sorts each file's block metadata. At this block size, that is a million narrow rows per terabyte.
BLOCK_BYTES = 1 << 20

_QUOTE = ord('"')
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int64) - np.isin(
    np.arange(256), list(b"]}")
)

_BLOCK_KEY = {"file": pa.string(), "range_start": pa.int64(), "block": pa.int64()}
_BLOCK_SCHEMA = pa.schema(
    _BLOCK_KEY
    | {
        "quotes": pa.int64(),
        "climb": pa.int64(),
        "climb_from_text": pa.int64(),
        "text": pa.binary(),
    }
)
# A segment belongs either to an array opened in an earlier block (``is_wanted`` is null) or to one opened in this block.
# ``inherited`` is the block's running count of elements started in the former; ``own`` is the same count for target
# arrays opened in this block.
_SEGMENT_SCHEMA = pa.schema(
    _BLOCK_KEY
    | {"place": pa.int64(), "inherited": pa.int64(), "own": pa.int64()}
    | {"is_wanted": pa.bool_(), "is_whole": pa.bool_(), "text": pa.binary()}
)
_PRECEDING_BLOCKS_WINDOW = "(PARTITION BY file ORDER BY range_start, block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


class MalformedDownloadError(ValueError):
    """Raised when a file is truncated or does not contain the expected array."""


def read_json_array(
    spark: SparkSession,
    path: str,
    member: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each array element's JSON text (``raw``), index in its file (``seq``) and file number (``file_no``).

    ``seq`` and ``file_no`` are 1-based. ``path`` is a UTF-8 file or a directory of such files. Each file contains
    either a top-level array or an object with the array under the key ``member``. No row ever holds more than one
    block or one element. Files are validated eagerly, so :class:`MalformedDownloadError` is raised by this call.
    """
    ship_package(spark)
    # A comma line separator lets Spark's text reader split the files and ensures no block starts in an escape sequence.
    text_df = spark.read.text(path, lineSep=",")
    fragments_df = text_df.selectExpr(
        "_metadata.file_name", "_metadata.file_block_start", "binary(value || ',')"
    )
    key_cols = list(_BLOCK_KEY)
    with staging_area(spark) as materialize:
        blocks_df = materialize(
            fragments_df.mapInArrow(
                partial(_build_blocks, block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
            )
        )
        start_states_df = (
            blocks_df.selectExpr(
                "*",
                f"coalesce(sum(quotes) OVER {_PRECEDING_BLOCKS_WINDOW}, 0) % 2 = 1 AS in_text",
            )
            .selectExpr(
                *key_cols,
                "in_text",
                "quotes",
                "IF(in_text, climb_from_text, climb) AS climb",
            )
            .selectExpr(
                "*", f"coalesce(sum(climb) OVER {_PRECEDING_BLOCKS_WINDOW}, 0) AS depth"
            )
        )
        with_state_df = blocks_df.select(*key_cols, "text").join(
            start_states_df.select(*key_cols, "in_text", "depth"), key_cols
        )
        segments_df = materialize(
            with_state_df.mapInArrow(
                partial(_extract_segments, member), from_arrow_schema(_SEGMENT_SCHEMA)
            )
        )

        balanced_df = aggregate(
            start_states_df,
            ["file"],
            "sum(quotes) % 2 = 0 AND sum(climb) = 0 AS is_closed",
        ).where("is_closed")
        valid_files = sorted(
            name
            for name, _ in balanced_df.join(
                segments_df.where("is_wanted"), "file", "semi"
            ).collect()
        )
        if len(valid_files) < len(text_df.inputFiles()):
            raise MalformedDownloadError(
                f"a file at {path} is cut off, or lacks its array"
            )
        file_no = array_position(lit(valid_files), col("file")).alias("file_no")
        return stage(_assemble_elements(segments_df).select(file_no, "seq", "raw"))


def _assemble_elements(segments_df: DataFrame) -> DataFrame:
    key_cols = list(_BLOCK_KEY)
    element_count_expr = "IF(inherits, inherited, 0) + own"
    offsets_df = (
        aggregate(
            segments_df,
            key_cols,
            "max(inherited) AS inherited",
            "max(own) AS own",
            "max_by(is_wanted, place) AS goes_on",
        )
        .selectExpr(
            "*",
            f"(last(goes_on, true) OVER {_PRECEDING_BLOCKS_WINDOW}) IS TRUE AS inherits",
        )
        .selectExpr(
            *key_cols,
            "inherits",
            f"coalesce(sum({element_count_expr}) OVER {_PRECEDING_BLOCKS_WINDOW}, 0) AS earlier",
        )
    )
    target_df = segments_df.join(offsets_df, key_cols).where(
        "coalesce(is_wanted, inherits)"
    )
    numbered_df = target_df.selectExpr(
        *key_cols,
        "is_whole",
        f"earlier + {element_count_expr} AS seq",
        "string(text) AS text",
    )
    concat_expr = "concat_ws('', sort_array(collect_list(struct(range_start, block, text))).text) AS text"
    reassembled_df = aggregate(
        numbered_df.where("NOT is_whole"), ["file", "seq"], concat_expr
    )
    elements_df = reassembled_df.unionByName(
        numbered_df.where("is_whole").select(reassembled_df.columns)
    )
    return elements_df.selectExpr(
        "file", "seq", r"btrim(text, ' \t\r\n') AS raw"
    ).where("raw <> ''")


def _marks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, byte value and running quote parity (true if odd) of each bracket, comma and unescaped quote."""
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[data])
    return offsets, data[offsets], np.cumsum(data[offsets] == _QUOTE) % 2 == 1


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_key, chunks in groupby(_concat_fragments(batches), itemgetter(0)):
        for block_index, text in enumerate(
            _split_after_commas((chunk for _, chunk in chunks), block_bytes)
        ):
            _, tokens, odd_quotes = _marks(text)
            stats = (
                (tokens == _QUOTE).sum(),
                _DEPTH_DELTA[tokens[~odd_quotes]].sum(),
                _DEPTH_DELTA[tokens[odd_quotes]].sum(),
            )
            yield pa.record_batch(
                [[value] for value in (*split_key, block_index, *stats, text)],
                schema=_BLOCK_SCHEMA,
            )


def _concat_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    for file_names, split_starts, fragments in (
        batch.columns for batch in batches if len(batch)
    ):
        key_changes = np.diff(
            file_names.dictionary_encode().indices.to_numpy()
        ) | np.diff(split_starts.to_numpy())
        offsets = [0, *(np.flatnonzero(key_changes) + 1).tolist(), len(fragments)]
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, fragments), pa.scalar(b"", fragments.type)
        )
        for offset, chunk in zip(offsets, chunks.to_pylist()):
            yield (file_names[offset].as_py(), split_starts[offset].as_py()), chunk


def _split_after_commas(chunks: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= min_bytes:
            end = buffer.index(b",", min_bytes - 1) + 1
            yield bytes(buffer[:end])
            del buffer[:end]
    if buffer:
        yield bytes(buffer)


def _extract_segments(
    member: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    array_start_re = re.compile(
        rb"\[\Z"
        if member is None
        else re.escape(json.dumps(member).encode()) + rb"\s*:\s*\[\Z"
    )
    for batch in batches:
        for *key, text, in_string, depth in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if rows := [
                (*key, *segment)
                for segment in _split_block(
                    text, in_string, depth - (member is not None), array_start_re
                )
            ]:
                yield pa.record_batch(list(zip(*rows)), schema=_SEGMENT_SCHEMA)


def _split_block(
    text: bytes, in_string: bool, depth: int, array_start_re: re.Pattern[bytes]
) -> Iterator[tuple]:
    """Split a block into segments at the element boundaries, which occur at nesting depth 1."""
    offsets, tokens, odd_quotes = _marks(text)
    is_structural = (odd_quotes == in_string) & (tokens != _QUOTE)
    offsets = offsets[is_structural]
    depth_deltas = _DEPTH_DELTA[tokens[is_structural]]
    is_boundary = depth + np.cumsum(depth_deltas) + (depth_deltas < 0) == 1
    inner_boundaries = zip(
        offsets[is_boundary].tolist(), depth_deltas[is_boundary].tolist()
    )
    boundaries = [(-1, 0 if depth > 0 else -1), *inner_boundaries, (len(text), 0)]

    inherited_count, own_count, is_target = 0, 0, None
    for (start, depth_delta), (end, _) in pairwise(boundaries):
        if depth_delta > 0:
            is_target = bool(
                array_start_re.search(text, text.rfind(b",", 0, start) + 1, start + 1)
            )
        if depth_delta >= 0:
            inherited_count += start >= 0 and is_target is None
            own_count += is_target is True
            yield start, inherited_count, own_count, is_target, start >= 0 and end < len(
                text
            ), text[
                start + 1 : end
            ]
