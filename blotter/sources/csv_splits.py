"""Assemble the lines of each CSV file split into records, using only the split's initial state."""

import codecs
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``begun_in`` is null for a complete record. For a fragment, it is the ID of the split where the record starts.
JOINED_SCHEMA = "export string, is_header boolean, text binary, begun_in long, place int, is_open boolean"


@dataclass(frozen=True)
class SplitContext:
    """The state needed to parse a split independently of the rest of its export."""

    export: str
    place: int
    # If the split starts inside quotes: the ID of the split where that record starts, and whether it is the header.
    inherited: int | None
    starts_in_header: bool
    # Whether Spark stripped a byte-order mark (BOM) from the split's first line although it is mid-export.
    lost_mark: bool


def join_lines(
    batches: Iterable[pa.RecordBatch], split_contexts: Mapping[int, SplitContext]
) -> Iterator[pa.RecordBatch]:
    """Join lines into ``JOINED_SCHEMA`` rows, using their ``split`` ID and ``opens`` and ``closes`` quote flags."""
    for split_id, split_batches in groupby(
        _slice_by_split(batches), lambda batch: batch["split"][0].as_py()
    ):
        yield from _join_split(split_id, split_contexts[split_id], split_batches)


def _slice_by_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        split_ids = batch["split"].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(split_ids)]
        ):
            yield batch[start:stop]


def _join_split(
    split_id: int, context: SplitContext, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        texts: pa.Array, is_first: bool, is_open: bool = False
    ) -> pa.RecordBatch:
        inherited_split = context.inherited if is_first else None
        record_start_split = (
            split_id if is_open and inherited_split is None else inherited_split
        )
        constants = {
            "export": pa.scalar(context.export),
            "is_header": pa.scalar(is_first and context.starts_in_header),
            "begun_in": pa.scalar(record_start_split, pa.int64()),
            "place": pa.scalar(context.place, pa.int32()),
            "is_open": pa.scalar(is_open),
        }
        columns = {
            name: pa.repeat(value, len(texts)) for name, value in constants.items()
        }
        return pa.record_batch(columns).add_column(2, "text", texts)

    in_quotes, is_first, pending_lines = context.inherited is not None, True, []
    for batch_index, batch in enumerate(batches):
        lines = batch["text"].cast(pa.binary())
        if context.lost_mark and not batch_index:
            lines = pa.concat_arrays(
                [pa.array([codecs.BOM_UTF8 + lines[0].as_py()]), lines[1:]]
            )
        opens, closes = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("opens", "closes")
        )
        ends_in_quotes = _compute_quote_state(opens, closes, in_quotes)
        in_quotes = ends_in_quotes[-1]
        end_offsets = np.flatnonzero(~ends_in_quotes) + 1
        if len(end_offsets):
            records = _concat_lines(
                [*pending_lines, lines], sum(map(len, pending_lines)) + end_offsets
            )
            yield from filter(
                len,
                [build_batch(records[:1], is_first), build_batch(records[1:], False)],
            )
            is_first, pending_lines, lines = False, [], lines[end_offsets[-1] :]
        pending_lines.append(lines)
    if in_quotes:
        yield build_batch(
            _concat_lines(pending_lines, [sum(map(len, pending_lines))]),
            is_first,
            is_open=True,
        )


def _concat_lines(lines: list[pa.Array], end_offsets: Iterable[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), pa.concat_arrays(lines)
        ),
        b"\n",
    )


def _compute_quote_state(
    opens: np.ndarray, closes: np.ndarray, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes. Either flag alone resets the state; both together toggle it."""
    toggle_counts = np.cumsum(opens & closes)
    last_reset_index = np.maximum.accumulate(
        np.where(opens != closes, np.arange(len(opens)), -1)
    )
    return (
        np.where(
            last_reset_index < 0,
            starts_in_quotes,
            (opens + toggle_counts)[last_reset_index],
        )
        + toggle_counts
    ) % 2 == 1
