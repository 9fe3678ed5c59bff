"""Remove text that occurs more than once, byte by byte, wherever it stands.

A string of ``size`` bytes is repeated if it also starts anywhere else. Every
such string is filed under its anchor, the short gram with the smallest hash
in it, so equal strings meet. Neighbouring strings share an anchor and travel
as one stretch of text. Stretches that recur as a whole are repeated
throughout. The others are compared with all different stretches of their
anchor: shards of them get Burrows-Wheeler transforms, and these are merged by
refining how they interleave, letter by letter, which also shows how long the
common prefixes are. No suffix is sorted again. ``LETTERS`` letters of equal
length make up a string, so as many refinements tell all repeats. An anchor
with very many different stretches would be too much for one task; there every
string is counted by its hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from runstats.llm.columns import unused
from runstats.llm.textbytes import SLICE, mixed, row_slices, running_sums, utf8
from runstats.session import cut_lineage

SIZE = 400
LETTERS = 5
GRAM = 64


def _hashes(sums: np.ndarray, factors: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * factors[starts] + (ends - starts).astype(np.uint64))


def stretches(data: np.ndarray, offsets: np.ndarray, size: int = SIZE) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of starts whose strings share their anchor: row, first and last start, anchor and whole text's hash.

    Starts count from the row's first byte. The leftmost smallest gram decides,
    so two equal strings are never in one run.
    """
    grams, width = np.uint64((1 << 36) - 1), size - GRAM + 1
    for low in range(0, len(data) - size + 1, SLICE):
        part = data[low:low + SLICE + size - 1]
        sums, factors = running_sums(part)
        n = len(part) - size + 1
        gram = mixed((sums[GRAM:] - sums[:-GRAM]) * factors[:len(part) - GRAM + 1])
        rank = ((gram & grams) << np.uint64(28)) | np.arange(len(gram), dtype=np.uint64)
        padded = np.full(-(-len(rank) // width) * width, np.iinfo(np.uint64).max)
        padded[:len(rank)] = rank
        blocks = padded.reshape(-1, width)
        to_left = np.minimum.accumulate(blocks, 1).ravel()
        to_right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        anchor = np.minimum(to_right[:n], to_left[width - 1:width - 1 + n]) & np.uint64((1 << 28) - 1)

        row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, low, low + n)))
        inside = low + np.arange(n) + size <= offsets[row + 1]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], n) - 1
        first, last = first[inside[first]], last[inside[first]]
        if len(first):
            own = row[first]
            yield (own, first + low - offsets[own], last + low - offsets[own], gram[anchor[first]],
                   _hashes(sums, factors, first, last + size))


def _find_stretches(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[rows] for whole in batches for rows in row_slices(whole["text"])):
            names = batch["name"].to_numpy()
            for row, first, last, anchor, whole in stretches(*utf8(batch["text"]), size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (names[row], first.astype(np.int32), last.astype(np.int32),
                                           anchor.view(np.int64), whole.view(np.int64))],
                    names=["name", "first", "last", "anchor", "whole"])
    return find


class Transform(NamedTuple):
    """Suffixes of a shard in order: the letter before each (0: none), and the place where it starts."""

    letters: np.ndarray
    places: np.ndarray


def _order(letters: np.ndarray) -> np.ndarray:
    """The stable order of small integers."""
    key = (letters.astype(np.uint64) << np.uint64(32)) | np.arange(len(letters), dtype=np.uint64)
    key.sort()
    return (key & np.uint64(0xFFFFFFFF)).astype(np.int64)


def transform(letters: np.ndarray, ends: np.ndarray, steps: np.ndarray, base: int) -> Transform:
    """The transform of one shard.

    A run of letters reaches up to each of ``ends`` and interleaves as many
    strings as its ``steps`` says: each letter is followed by the one that
    many places on. A string ends in a 0. Suffixes are ordered by their first
    ``LETTERS`` letters. Places count from ``base``.
    """
    n, sizes = len(letters), np.diff(ends, prepend=0)
    at = np.arange(n)
    step, end = np.repeat(steps, sizes), np.repeat(ends, sizes)
    before = np.where(at - np.repeat(ends - sizes, sizes) >= step, letters[at - step], 0)
    order = at
    for k in reversed(range(LETTERS)):
        at = order + k * step[order]
        order = order[_order(np.where(at < end[order], letters[np.minimum(at, n - 1)], 0))]
    return Transform(before[order], order + base)


def merge(a: Transform, b: Transform) -> tuple[Transform, np.ndarray]:
    """Both shards' transform, and for each suffix the number of its block.

    ``from_b`` tells which shard the next suffix comes from. Putting each
    suffix's preceding letter in front of it and sorting by that letter gives
    the interleaving by one letter more; suffixes in one block agree in all
    letters so far.
    """
    n = len(a.letters) + len(b.letters)
    from_b = np.arange(n) >= len(a.letters)
    block = np.zeros(n, np.int64)
    letters = np.empty(n, a.letters.dtype)
    for _ in range(LETTERS):
        letters[~from_b], letters[from_b] = a.letters, b.letters
        order = _order(letters)
        from_b, letter, block = from_b[order], letters[order], block[order]
        block = np.cumsum(np.append(False, (letter[1:] != letter[:-1]) | (block[1:] != block[:-1])))
    places = np.empty(n, np.int64)
    places[~from_b], places[from_b] = a.places, b.places
    letters[~from_b], letters[from_b] = a.letters, b.letters
    return Transform(letters, places), block


def _shared_blocks(runs: list[np.ndarray], starts: np.ndarray, letter: int, shard_letters: int) -> list[np.ndarray]:
    """For each run of letters, whether the string from each of its first ``starts`` places is also elsewhere."""
    ends = np.cumsum([len(x) for x in runs])
    sizes = np.diff(ends, prepend=0)
    shards, low = [Transform(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while low < len(runs):
        begin = int(ends[low] - sizes[low])
        high = max(low + 1, int(np.searchsorted(ends, begin + shard_letters, "right")))
        shards.append(transform(np.concatenate(runs[low:high]), ends[low:high] - begin,
                                np.minimum(starts[low:high], letter), begin))
        low = high
    while len(shards) > 1:
        merged = [merge(*pair) for pair in zip(shards[::2], shards[1::2])]
        shards, block = [m for m, _ in merged] + shards[len(merged) * 2:], merged[-1][1]
    places = shards[0].places
    inside = np.arange(int(ends[-1])) - np.repeat(ends - sizes, sizes) < np.repeat(starts, sizes)
    block, places = block[inside[places]], places[inside[places]]
    found = np.zeros(len(inside), bool)
    found[places] = np.bincount(block)[block] > 1
    return [found[end - size:end - size + n] for size, end, n in zip(sizes.tolist(), ends.tolist(), starts.tolist())]


def repeated_starts(texts: list[bytes], size: int = SIZE, shard_letters: int = SLICE) -> list[np.ndarray]:
    """For each text, whether the ``size`` bytes from each start on also start elsewhere in these texts.

    A letter that occurs once settles the strings that hold it. What is left
    is cut out, each different form of it once, and transformed and merged.
    """
    letter = size // LETTERS
    lengths = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    letters, open_ = np.zeros(len(data), np.uint64), np.zeros(len(data), bool)
    for length, end in zip(lengths.tolist(), ends.tolist()):
        sums, factors = running_sums(data[end - length:end - 1])
        letters[end - length:end - letter] = mixed((sums[letter:] - sums[:-letter]) * factors[:length - letter]) | np.uint64(1)
        open_[end - length:end - size] = True
    # counts by some bits only can be too high, which leaves more to compare
    few = (letters & np.uint64((1 << (2 * len(data)).bit_length()) - 1)).astype(np.int64)
    recurs = np.bincount(few)[few] > 1
    for k in range(0, size, letter):
        open_[:len(data) - k] &= recurs[k:]

    edges = np.flatnonzero(np.diff(np.concatenate([[False], open_, [False]]).astype(np.int8)))
    forms: dict[bytes, list[int]] = {}
    for start, stop in edges.reshape(-1, 2).tolist():
        forms.setdefault(data[start:stop + size - 1].tobytes(), []).append(start)
    found = np.zeros(len(data), bool)
    if forms:
        runs, starts = [], np.array([len(form) - size + 1 for form in forms])
        for at, n in zip(forms.values(), starts.tolist()):
            if n < letter:  # only the letters that follow one of the starts
                runs += [letters[at[0] + k:at[0] + k + n] for k in range(0, size, letter)]
            else:
                runs.append(letters[at[0]:at[0] + n + size - letter])
            runs.append(np.zeros(min(n, letter), np.uint64))
        sizes = np.where(starts < letter, starts * (LETTERS + 1), starts + size)
        _, ranks = np.unique(np.concatenate([*runs, np.zeros(1, np.uint64)]), return_inverse=True)
        runs = np.split(ranks[:-1], np.cumsum(sizes)[:-1])
        for at, repeats in zip(forms.values(), _shared_blocks(runs, starts, letter, shard_letters)):
            for start in at:
                found[start:start + len(repeats)] = repeats | (len(at) > 1)
    return [found[end - length:max(end - length, end - size)] for length, end in zip(lengths.tolist(), ends.tolist())]


def _spans(starts: np.ndarray, size: int) -> np.ndarray:
    """Runs of covered bytes, as (start, stop) rows, of strings at these sorted starts."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    gap = np.flatnonzero(np.diff(starts) > size)
    return np.stack([starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + size], 1)


def _compare(size: int):
    """Spans of the stretches of these anchors in which strings are repeated."""
    def compare(table: pa.Table) -> pa.Table:
        found = repeated_starts(table["piece"].to_pylist(), size)
        names, spans = [], []
        for name, first, repeats in zip(table["name"].to_pylist(), table["first"].to_pylist(), found):
            own = _spans(np.flatnonzero(repeats) + first, size)
            names += [name] * len(own)
            spans.append(own)
        spans = np.concatenate(spans)
        return pa.table({"name": pa.array(names, pa.int64()), "start": spans[:, 0], "stop": spans[:, 1]})
    return compare


def _cut_pieces(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[rows] for whole in batches for rows in row_slices(whole["text"])):
            rows = []
            for name, text, wanted in zip(*(batch[c].to_pylist() for c in ("name", "text", "wanted"))):
                text = (text or "").encode()
                rows += [(name, w["anchor"], w["many"], w["first"], text[w["first"]:w["last"] + size]) for w in wanted]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()))],
                names=["name", "anchor", "many", "first", "piece"])
    return cut


def _hash_strings(size: int):
    """Every string of these stretches: where it starts, its anchor and its hash."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[rows] for whole in batches for rows in row_slices(whole["piece"], SLICE)):
            data, offsets = utf8(batch["piece"])
            n = np.diff(offsets) - size + 1
            row = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = offsets[row] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (batch["name"].to_numpy()[row], batch["first"].to_numpy()[row] + place,
                                       batch["anchor"].to_numpy()[row],
                                       _hashes(*running_sums(data), at, at + size).view(np.int64))],
                names=["name", "start", "anchor", "string"])
    return find


def _counted(pieces: DataFrame, size: int) -> DataFrame:
    """``name, start, stop`` of the strings that are in several of these stretches, for any number of them."""
    strings = pieces.mapInArrow(_hash_strings(size), "name long, start long, anchor long, string long")
    # written out, so that a string of very many stretches can be split in the join
    repeated = cut_lineage(strings.groupBy("anchor", "string").count().filter("count > 1").drop("count"))
    return strings.join(repeated, ["anchor", "string"]).select("name", "start", (F.col("start") + size).alias("stop"))


def repeated_spans(rows: DataFrame, most_stretches: int = 1 << 12, size: int = SIZE) -> DataFrame:
    """``name, spans`` for rows ``name, text`` that hold repeated strings.

    ``spans`` are runs of covered bytes that may overlap. Rows of one name
    have the same text and get the same spans. Up to ``most_stretches``
    different stretches of an anchor are compared in one task.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = cut_lineage(rows.filter(F.octet_length("text") >= size)
                        .mapInArrow(_find_stretches(size), "name long, first int, last int, anchor long, whole long"))
    wholes = cut_lineage(found.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("name", "first", "last")).alias("at")))
    shared = (wholes.groupBy("anchor").agg(F.count("*").alias("n_wholes")).filter("n_wholes > 1")
              .select("anchor", (F.col("n_wholes") > most_stretches).alias("many")))

    recurring = (found.join(wholes.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"])
                 .select("name", F.col("first").cast("long").alias("start"), (F.col("last") + size).cast("long").alias("stop")))
    wanted = (wholes.join(shared, "anchor").select("at.name", F.struct("anchor", "many", "at.first", "at.last").alias("w"))
              .groupBy("name").agg(F.collect_list("w").alias("wanted")))
    pieces = (rows.join(wanted, "name")
              .mapInArrow(_cut_pieces(size), "name long, anchor long, many boolean, first long, piece binary"))
    if shared.filter("many").limit(1).count():
        pieces = cut_lineage(pieces)
        recurring = recurring.unionByName(_counted(pieces.filter("many"), size))
    matched = (pieces.filter("not many").groupBy(F.pmod("anchor", F.lit(4 * partitions)).alias("bucket"))
               .applyInArrow(_compare(size), "name long, start long, stop long"))
    return recurring.unionByName(matched).groupBy("name").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _cut(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The maximal removed runs, and what is left of each text."""
    for texts, all_spans in columns:
        rows = []
        for text, spans in zip(texts.to_pylist(), all_spans.to_pylist()):
            text, at, kept, runs = (text or "").encode(), 0, [], []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                if runs and start <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                else:
                    runs.append({"start": start, "stop": stop})
            for run in runs:
                kept.append(text[at:run["start"]])
                at = run["stop"]
            rows.append({"spans": runs, "kept": b"".join([*kept, text[at:]])})
        yield pa.array(rows, pa.struct([
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    most_stretches: int = 1 << 12, removed: str = "removed_spans", kept: str = "kept_bytes",
                    size: int = SIZE) -> DataFrame:
    """``docs`` with ``removed_spans`` and ``kept_bytes``, or columns of other names: every text without the bytes of repeated strings.

    A byte goes if any ``size``-byte string over it also starts elsewhere, in
    the same text or another; strings are judged on the texts as they came.
    Spans are maximal runs of removed bytes. What is kept may begin or end
    inside a character. A null text is an empty one. Repeated rows repeat each
    other. Existing columns of these names are replaced. An anchor with more
    than ``most_stretches`` different stretches is spread over many tasks.
    ``size`` is a multiple of ``LETTERS`` above ``GRAM``.
    """
    if size % LETTERS or size <= GRAM:
        raise ValueError(f"size must be a multiple of {LETTERS} above {GRAM}, not {size}")
    docs = docs.drop(removed, kept)
    name = F.xxhash64(F.col(id_col), F.col(text))
    spans = repeated_spans(docs.select(name.alias("name"), F.col(text).alias("text")), most_stretches, size)
    span_name, found, cut_text = unused(docs, "span_name", "spans", "cut")
    spans = spans.select(F.col("name").alias(span_name), F.col("spans").alias(found))
    cut = F.arrow_udf(_cut, "spans array<struct<start long, stop long>>, kept binary")
    joined = docs.alias("d").join(spans, name == F.col(span_name), "left")
    return (joined.select("d.*", cut(F.col(f"d.{text}"), F.col(found)).alias(cut_text))
            .select("d.*", F.col(f"{cut_text}.spans").alias(removed), F.col(f"{cut_text}.kept").alias(kept)))


def whole_characters(kept: Column | str) -> Column:
    """The text of UTF-8 bytes without the parts of characters that were cut in two."""
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in columns:
            yield pa.array([None if r is None else r.decode("utf-8", "ignore") for r in rows.to_pylist()], pa.string())

    decode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(kept)
