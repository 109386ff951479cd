"""Fill-in-the-middle training texts.

A document is cut twice between words and written so that its middle comes last,
after a marker, which teaches a model to fill gaps. All texts of a batch are
rearranged at once. Between two cuts every byte moves by the same distance, so the
distances are noted only where they change, summed up along the batch, and the bytes
scattered to their new places. Restoring gathers them from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import binary_array, joined_texts, text_chunks

#: What stands before the prefix, the middle and the suffix.
MARKERS = [b"<P>", b"<M>", b"<S>"]
WIDTH = 3
#: The order in which each form has prefix (0), middle (1) and suffix (2).
FORMS = {"plain": (0, 1, 2), "psm": (0, 2, 1), "spm": (2, 0, 1)}
_NAMES = np.array(list(FORMS))
#: Percentage of documents to rearrange, and of those to begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80

_PLACES = np.array(list(FORMS.values()))
_SIGNS = np.array([list(m) for m in MARKERS], np.uint8)


def _markers(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where markers begin in ``data``, and in which text."""
    at = np.flatnonzero(data[: len(data) - WIDTH + 1] == _SIGNS[0, 0]) if len(data) >= WIDTH else np.zeros(0, np.int64)
    at = at[np.isin(data[at + 1], _SIGNS[:, 1]) & (data[at + 2] == _SIGNS[0, 2])]
    text = np.searchsorted(starts, at, side="right") - 1
    whole = at + WIDTH <= starts[text + 1]
    return at[whole], text[whole]


def word_ends(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of each text end, text after text, and how many each has.

    A unit is a word with the white space before it; white space after the last word
    is one as well. ``starts`` has the beginning of each text and the end of the last.
    """
    space = (data == 32) | (data >= 9) & (data <= 13)
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = ~space[:-1] & space[1:]
    ends[starts[1:][np.diff(starts) > 0]] = True
    at = np.flatnonzero(ends)
    return at, np.diff(np.searchsorted(at, starts, side="right"))


def _move(size: int, here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Where each of ``size`` bytes lies there, if runs that begin at ``here``, in
    ascending order, begin at ``there``."""
    steps = np.zeros(size + 1, np.int64)
    #: A run without bytes begins where the next one does; their steps add up.
    np.add.at(steps, here, np.diff(there - here, prepend=0))
    return np.arange(size) + np.cumsum(steps[:-1])


def _layout(sizes: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the sizes of prefix, middle and suffix of each text: where each begins in
    the output, and where the outputs begin and the last one ends."""
    marked = WIDTH * (form > 0)[:, None]
    places = _PLACES[form]
    ordered = np.take_along_axis(sizes, places, axis=1) + marked
    starts = np.concatenate(([0], np.cumsum(ordered.sum(axis=1))))
    begins = np.empty_like(sizes)
    np.put_along_axis(begins, places, np.cumsum(ordered, axis=1) - ordered + marked + starts[:-1, None], axis=1)
    return begins, starts


def rearrange(data: np.ndarray, starts: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Rearranged texts, where each begins, and their n, form, prefix_chars and middle_chars.

    ``draws`` has four random numbers for each text: two for the cuts, one that decides
    whether it is rearranged, and one for the form.
    """
    ends, n = word_ends(data, starts)
    first = np.cumsum(n) - n
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    at = np.concatenate((ends, [0]))[np.maximum(first[:, None] + cuts - 1, 0)]
    at = np.where(cuts > 0, at, starts[:-1, None])
    marked = np.bincount(_markers(data, starts)[1], minlength=len(n)) > 0
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= REARRANGED)
    form = np.where(plain, 0, np.where(draws[:, 3] % 100 < SUFFIX_FIRST, 2, 1))

    edges = np.column_stack((starts[:-1], at, starts[1:]))
    begins, out_starts = _layout(np.diff(edges, axis=1), form)
    out = np.empty(out_starts[-1], np.uint8)
    out[_move(len(data), edges[:, :3].ravel(), begins.ravel())] = data
    out[(begins[form > 0] - WIDTH)[:, :, None] + np.arange(WIDTH)] = _SIGNS

    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    lengths = np.diff(characters[edges], axis=1)
    return out, out_starts, {"n": n, "form": form, "prefix_chars": lengths[:, 0], "middle_chars": lengths[:, 1]}


def restore(data: np.ndarray, starts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts from which :func:`rearrange` made ``data``, and where each begins."""
    marks, text = _markers(data, starts)
    marks, changed = marks[form[text] > 0].reshape(-1, 3), np.flatnonzero(form)
    #: A plain text counts as prefix.
    begins = np.repeat(starts[:-1, None], 3, axis=1)
    stops = np.column_stack((starts[1:], begins[:, :2]))
    places = (changed[:, None], _PLACES[form[changed]])
    begins[places] = marks + WIDTH
    stops[places] = np.column_stack((marks[:, 1:], starts[changed + 1]))
    sizes = stops - begins
    ends = np.cumsum(sizes)
    return data[_move(ends[-1], ends - sizes.ravel(), begins.ravel())], np.concatenate(([0], ends[2::3]))


def draws_of(key: Column, seed: int = 42) -> Column:
    """Four stable random numbers for each key: the first 32 hex digits of a SHA-256, in eights."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digits, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Rearrange half of ``docs`` (doc_id, text), chosen and cut by doc_id.

    Returns one row per row: doc_id, n (units between which the text can be cut), form
    (plain, psm or spm), prefix_chars, middle_chars (null if plain) and output. A null
    text counts as empty. Empty texts, and those that hold a marker, stay plain. Rows
    that share a doc_id, also a null one, share the draws. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            draws = chunk.column("draws").flatten().to_numpy().reshape(-1, 4)
            out, starts, facts = rearrange(*joined_texts(chunk), draws)
            plain = facts["form"] == 0
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(facts["n"]), pa.array(_NAMES[facts["form"]]), *[pa.array(facts[c], mask=plain) for c in ("prefix_chars", "middle_chars")], binary_array(out, starts).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text", draws_of(F.col("doc_id"), seed).alias("draws"))
    return rows.mapInArrow(write, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(rows: DataFrame) -> DataFrame:
    """Add ``restored``, the text before it was rearranged, to rows with form and output."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, column="output"):
            form = np.array([list(FORMS).index(f) for f in chunk.column("form").to_pylist()], np.int64)
            texts = binary_array(*restore(*joined_texts(chunk, "output"), form)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*chunk.columns, texts], names=[*chunk.schema.names, "restored"])

    return rows.mapInArrow(read, rows.withColumn("restored", F.lit("")).schema)
