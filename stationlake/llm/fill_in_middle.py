"""Texts rearranged for learning to fill in their middle, and put back.

A text is cut twice between tokens, which are words with the white space before them. Its three parts are
written behind marks: ``<P>`` prefix, ``<S>`` suffix and ``<M>`` middle, with the middle last and prefix or
suffix first. All texts of a batch are moved at once. Where a part begins, a difference array holds the
change in how far bytes move; its running sum is every byte's displacement, by which numpy scatters the
batch into its new order. Restoring gathers the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake._util import as_col

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: The letters of the marks before prefix, middle and suffix.
LETTERS = np.frombuffer(b"PMS", np.uint8)
MARK_BYTES = 3
#: Bytes of a batch that are moved at a time, which bounds the memory for their displacements.
BLOCK_BYTES = 1 << 22

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

FORMED = "struct<n_tokens:long,form:string,output:string,prefix_chars:long,middle_chars:long>"


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins, followed by where the last ends. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)), at - at[0]


def _texts(data: np.ndarray, at: np.ndarray) -> pa.Array:
    joined = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(np.ascontiguousarray(at)), pa.py_buffer(data)])
    return joined.cast(pa.string())


def displacements(starts: np.ndarray, moves: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Blocks of positions up to ``size``, and what each position becomes when those from ``starts[i]`` on move by ``moves[i]``.

    ``starts`` ascend; of parts that start at one place, all but the last are empty.
    """
    changes, moved = np.diff(moves, prepend=0), 0
    for at in range(0, size, BLOCK_BYTES):
        end = min(at + BLOCK_BYTES, size)
        first, last = np.searchsorted(starts, [at, end])
        steps = np.zeros(end - at, np.int64)
        np.add.at(steps, starts[first:last] - at, changes[first:last])
        steps[0] += moved
        shift = np.cumsum(steps, out=steps)
        moved = shift[-1]
        yield slice(at, end), shift + np.arange(at, end)


def _marks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks begin, and the number of the text that each is in."""
    found = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], LETTERS)) if len(data) > 2 else np.zeros(0, np.int64)
    text = np.searchsorted(at, found, "right") - 1
    inside = found + MARK_BYTES <= at[text + 1]
    return found[inside], text[inside]


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points in each stretch of bytes; the stretches ascend and do not overlap."""
    leading = np.append((data & 0xC0) != 0x80, False).view(np.uint8)
    bounds = np.stack([starts, ends], axis=1).ravel()
    return np.where(ends > starts, np.add.reduceat(leading, bounds, dtype=np.int64)[::2], 0)


def arranged(texts: pa.Array, draws: list[np.ndarray], forms: np.ndarray) -> pa.StructArray:
    """One batch in its new order; see ``fill_in_middle``."""
    data, at = _bytes(texts)
    begin, end = at[:-1], at[1:]
    blank = WHITE_SPACE[data]
    last = ~blank
    last[:-1] &= blank[1:]
    last[end[end > begin] - 1] = True
    token_ends = np.flatnonzero(last) + 1
    first, after = np.searchsorted(token_ends, begin, "right"), np.searchsorted(token_ends, end, "right")
    n_tokens = after - first
    lower, upper = np.sort([draw % (n_tokens + 1) for draw in draws], axis=0)
    bounds = np.append(token_ends, 0)
    cut = [np.where(n > 0, bounds[first + n - 1], begin) for n in (lower, upper)]

    marked = np.zeros(len(begin), bool)
    marked[_marks(data, at)[1]] = True
    forms = np.where((end == begin) | marked, PLAIN, forms)
    moved = forms != PLAIN
    out_at = np.append(0, np.cumsum(end - begin + 3 * MARK_BYTES * moved))
    prefix, suffix = cut[0] - begin, end - cut[1]
    prefix_first = forms == PREFIX_FIRST
    to_prefix = out_at[:-1] + MARK_BYTES + np.where(prefix_first, 0, suffix + MARK_BYTES)
    to_suffix = out_at[:-1] + MARK_BYTES + np.where(prefix_first, prefix + MARK_BYTES, 0)
    to_middle = out_at[:-1] + 3 * MARK_BYTES + prefix + suffix
    starts = np.stack([begin, *cut], axis=1)
    targets = np.stack([to_prefix, to_middle, to_suffix], axis=1)
    moves = np.where(moved[:, None], targets - starts, (out_at[:-1] - begin)[:, None])

    out = np.empty(out_at[-1], np.uint8)
    for here, there in displacements(starts.ravel(), moves.ravel(), len(data)):
        out[there] = data[here]
    for offset, letter in ((3, ord("<")), (2, LETTERS), (1, ord(">"))):
        out[targets[moved] - offset] = letter
    parts = [pa.array(_characters(data, a, b), mask=~moved) for a, b in ((begin, cut[0]), (cut[0], cut[1]))]
    columns = [pa.array(n_tokens, pa.int64()), pa.array(forms.tolist(), pa.string()), _texts(out, out_at), *parts]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "form", "output", "prefix_chars", "middle_chars"])


def put_back(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The original texts of one batch; see ``restored``."""
    data, at = _bytes(outputs)
    marks, text = _marks(data, at)
    moved = np.isin(forms, (PREFIX_FIRST, SUFFIX_FIRST))
    marks, text = marks[moved[text]], text[moved[text]]
    if not np.array_equal(text, np.repeat(np.flatnonzero(moved), 3)):
        raise ValueError("a rearranged text must hold each mark once")
    begin, end = at[:-1], at[1:]
    found = marks.reshape(-1, 3) + MARK_BYTES
    ends = np.column_stack([found[:, 1:] - MARK_BYTES, end[moved]])
    suffix_first = forms[moved] == SUFFIX_FIRST
    # Columns are the parts as written: prefix, suffix, middle or suffix, prefix, middle.
    order = np.where(suffix_first[:, None], [1, 2, 0], [0, 2, 1])
    source, stop = np.take_along_axis(found, order, 1), np.take_along_axis(ends, order, 1)

    text_at = np.append(0, np.cumsum(end - begin - 3 * MARK_BYTES * moved))
    starts = np.repeat(text_at[:-1, None], 3, axis=1)
    sources = np.repeat(begin[:, None], 3, axis=1)
    starts[moved, 1:] += np.cumsum(stop - source, axis=1)[:, :2]
    sources[moved] = source
    out = np.empty(text_at[-1], np.uint8)
    for here, there in displacements(starts.ravel(), (sources - starts).ravel(), len(out)):
        out[here] = data[there]
    return _texts(out, text_at)


def fill_in_middle(text: str | Column, draw: str | Column, other_draw: str | Column, form: str | Column) -> Column:
    """Each text in its new order, as a struct with ``FORMED``'s fields.

    The draws are whole numbers from 0; modulo the number of tokens plus one, the smaller says after how
    many tokens the prefix ends, the larger the middle. ``form`` is ``psm``, ``spm`` or ``plain``. Texts that
    are empty or hold a mark stay plain, which ``form`` in the result says; plain texts have no part lengths.
    A null text is empty, a null draw 0, a null form plain.
    """

    @F.arrow_udf(FORMED)
    def arrange(texts: pa.Array, a: pa.Array, b: pa.Array, forms: pa.Array) -> pa.Array:
        draws = [x.to_numpy(zero_copy_only=False) for x in (a, b)]
        return arranged(texts, draws, np.array(forms.to_pylist(), str))

    zero, plain = F.lit(0).cast("long"), F.lit(PLAIN)
    draws = [F.coalesce(as_col(x).cast("long"), zero) for x in (draw, other_draw)]
    return arrange(as_col(text), *draws, F.coalesce(as_col(form), plain))


def restored(output: str | Column, form: str | Column) -> Column:
    """The exact text that ``fill_in_middle`` rearranged, from its ``output`` and ``form``."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return put_back(outputs, np.array(forms.to_pylist(), str))

    return restore(as_col(output), F.coalesce(as_col(form), F.lit(PLAIN)))
