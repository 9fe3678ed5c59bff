"""Language-model scores of texts by word classes (Brown et al.), found by exchange clustering.

A text's probability is the product over its tokens of two factors: how often
the token's class follows the class before it, and how often the class is
that very word. Classes are found by the exchange algorithm: a word moves to
the class where the likelihood of the training texts grows most.

Texts are held in *blocks* of some megabytes, each with the list of its
distinct words, so that counts of any number of words are found by joining
those lists with the vocabulary, which never leaves the executors. Only what
has a size bound reaches the driver: words with at least one in
``1 / frequent_share`` tokens, and the counts of pairs of classes. Rarer words
move between classes together with all that end like them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from runstats.llm.textbytes import mixed, pack_numbers, range_hashes, row_slices, unpack_numbers, utf8, words
from runstats.session import scratch_path

#: The name of the token that ends every text; all others are hashes of words.
END = 0
ENDINGS = 1024
ADDED = 0.1

_BLOCK = pa.schema([("words", pa.list_(pa.int64())), ("endings", pa.list_(pa.int32())),
                    ("trained", pa.list_(pa.int64())), ("tokens", pa.binary()),
                    ("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64()))])
_BLOCK_DDL = ("words array<bigint>, endings array<int>, trained array<bigint>, tokens binary, ids array<bigint>, "
              "held_out array<boolean>, sizes array<bigint>")
_SCORES = pa.schema([("id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


def _row(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """One row whose columns are lists, or packed numbers."""
    arrays = [pa.array([c], f.type) if f.type == pa.binary() else
              pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, f.type.value_type))
              for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number below ``ENDINGS`` for the last three bytes of each word."""
    code = np.zeros(len(starts), np.uint64)
    for k in range(1, 4):
        at = ends - k
        byte = np.where(at >= starts, data[np.maximum(at, 0)], 0).astype(np.uint64)
        code = code * np.uint64(256) + np.where((byte >= 65) & (byte <= 90), byte + np.uint64(32), byte)
    return (mixed(code) % np.uint64(ENDINGS)).astype(np.int32)


def _blocks(size: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch["text"], size):
                data, offsets = utf8(batch["text"][part])
                starts, ends = words(data, offsets)
                coded = pa.array(range_hashes(data, starts, ends, fold=True).view(np.int64)).dictionary_encode()
                word = coded.indices.to_numpy()
                first = np.empty(len(coded.dictionary), np.int64)
                first[word[::-1]] = np.arange(len(word))[::-1]
                # number 0 is the end of a text, which stands behind the words of each
                stops = np.searchsorted(starts, offsets[1:]) + np.arange(len(offsets) - 1)
                tokens = np.zeros(len(word) + len(stops), np.int32)
                is_word = np.ones(len(tokens), bool)
                is_word[stops] = False
                tokens[is_word] = word + 1
                sizes = np.diff(stops, prepend=-1)
                held = batch["held_out"][part].to_numpy(zero_copy_only=False).astype(bool)
                yield _row(_BLOCK, np.append(END, coded.dictionary.to_numpy()),
                           np.append(np.int32(0), _endings(data, starts[first], ends[first])),
                           np.bincount(tokens[np.repeat(~held, sizes)], minlength=len(first) + 1), pack_numbers(tokens),
                           batch["id"][part], held, sizes)
    return build


@dataclass(frozen=True)
class Units:
    """What moves between classes: each frequent word alone, all others by their ending."""

    names: np.ndarray  # the frequent words, sorted

    def __len__(self) -> int:
        return len(self.names) + ENDINGS

    def of(self, names: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, at, len(self.names) + endings)


def _list(column: pa.Array | pa.ChunkedArray, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _pairs(units: Units):
    """Neighbouring units in the training texts, counted per block; a text's first word follows an end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                unit = units.of(_list(batch["words"], row), _list(batch["endings"], row))
                seen = ~np.repeat(_list(batch["held_out"], row), _list(batch["sizes"], row))
                line = np.append(unit[0], unit[unpack_numbers(batch["tokens"][row].as_py())[seen]])
                pair, n = np.unique(line[:-1] * len(units) + line[1:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])
    return count


def _neighbours(blocks: DataFrame, units: Units) -> DataFrame:
    """One row per unit: the units before it (``side`` 0) and behind it (1) with their counts."""
    pairs = blocks.select("words", "endings", "tokens", "held_out", "sizes").mapInArrow(
        _pairs(units), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    left, right = F.floor(F.col("pair") / len(units)).cast("int"), (F.col("pair") % len(units)).cast("int")
    both = pairs.select(F.inline(F.array(
        F.struct(left.alias("unit"), right.alias("other"), F.lit(1).alias("side"), "n"),
        F.struct(right.alias("unit"), left.alias("other"), F.lit(0).alias("side"), "n"))))
    return both.groupBy("unit").agg(F.collect_list(F.struct("other", "side", "n")).alias("near"))


def _near(batch: pa.RecordBatch, classes: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, float]]:
    """Each unit with its neighbours by side and class, and how often it follows itself."""
    for row, unit in enumerate(batch["unit"].to_pylist()):
        other, side, n = (c.to_numpy() for c in batch["near"][row].values.flatten())
        sums = np.bincount(side * k + classes[other], n, 2 * k).reshape(2, k)
        yield unit, sums, float(n[(other == unit) & (side == 1)].sum())


def _class_pairs(near: DataFrame, classes: np.ndarray, k: int) -> np.ndarray:
    """How often each class follows each other class."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            for unit, sums, _ in _near(batch, classes, k):
                total[classes[unit]] += sums[1]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at].astype(np.int64))], names=["at", "n"])

    counts = np.zeros(k * k)
    for at, n in near.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        counts[at] = n
    return counts.reshape(k, k)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def move_unit(counts: np.ndarray, own: int, before: np.ndarray, behind: np.ndarray, self_pairs: float) -> int:
    """Move one unit to the class where it adds most to the likelihood, and return that class.

    ``counts`` holds the pairs of classes and is changed by the move; ``before``
    and ``behind`` are the unit's neighbours by class, both with the
    ``self_pairs`` where it follows itself.
    """
    before, behind = before.copy(), behind.copy()
    counts[own] -= behind
    counts[:, own] -= before
    counts[own, own] += self_pairs
    before[own] -= self_pairs
    behind[own] -= self_pairs
    left, right = np.flatnonzero(before), np.flatnonzero(behind)
    rows, columns = counts[:, right], counts[left].T
    gain = (_xlogx(rows + behind[right]) - _xlogx(rows)).sum(1) + (_xlogx(columns + before[left]) - _xlogx(columns)).sum(1)
    # where a class is the unit's own neighbour, one cell takes both shares
    cell = np.diagonal(counts)
    gain += _xlogx(cell + before + behind + self_pairs) + _xlogx(cell) - _xlogx(cell + behind) - _xlogx(cell + before)
    # wherever the unit goes, the classes around it get its pairs back
    for total, more in ((counts.sum(1) + before, behind.sum() + self_pairs),
                        (counts.sum(0) + behind, before.sum() + self_pairs)):
        gain -= _xlogx(total + more) - _xlogx(total)
    to = own if gain[own] >= gain.max() - 1e-6 else int(gain.argmax())
    before[to] += self_pairs
    behind[to] += self_pairs
    counts[to] += behind
    counts[:, to] += before
    counts[to, to] -= self_pairs
    return to


def likelihood(counts: np.ndarray) -> float:
    """What the pairs of classes add to the training texts' log likelihood."""
    return float(_xlogx(counts).sum() - _xlogx(counts.sum(0)).sum() - _xlogx(counts.sum(1)).sum())


def exchange(near: DataFrame, classes: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Move units to better classes, and count the pairs of classes.

    Every task moves its own units one by one, not knowing of the others'
    moves. Where all moves together make things worse, a round takes back half
    of them, so the likelihood never falls.
    """
    counts, share = _class_pairs(near, classes, k), 1.0
    for round_no in range(rounds):
        def move(batches: Iterator[pa.RecordBatch], classes=classes, counts=counts) -> Iterator[pa.RecordBatch]:
            counts, classes = counts.copy(), classes.copy()
            for batch in batches:
                moved = []
                for unit, sums, own in _near(batch, classes, k):
                    to = move_unit(counts, classes[unit], sums[0], sums[1], own)
                    if to != classes[unit]:
                        classes[unit] = to
                        moved.append((unit, to))
                yield pa.RecordBatch.from_arrays([pa.array([m[i] for m in moved], pa.int32()) for i in (0, 1)],
                                                 names=["unit", "to"])

        moves = near.mapInArrow(move, "unit int, to int").collect()
        draw = np.random.default_rng(round_no).random(len(classes))
        while moves:
            moves = [m for m in moves if draw[m.unit] < share]
            tried = classes.copy()
            tried[[m.unit for m in moves]] = [m.to for m in moves]
            found = _class_pairs(near, tried, k)
            if likelihood(found) > likelihood(counts):
                classes, counts = tried, found
                break
            share /= 2
    return classes, counts


def _score(units: Units, classes: np.ndarray, follows: np.ndarray, tokens: np.ndarray, distinct: np.ndarray,
           discount: float, n_all: int, n_distinct: int):
    """Scores of a block's texts from the training counts of its words."""
    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        names, token = _list(block["words"], 0), unpack_numbers(block["tokens"][0].as_py())
        n = np.zeros(len(names))
        n[found["at"].to_numpy()] = found["n"].to_numpy()
        of = classes[units.of(names, _list(block["endings"], 0))]
        base = np.log10((n + ADDED) / (n_all + ADDED * (n_distinct + 1)))
        # each known word gives up a share for words not seen; a class without words has only such
        share = np.where(n > 0, n - discount, np.maximum(discount * distinct[of], 1e-9))
        word = np.where(tokens[of] > 0, np.log10(share / np.maximum(tokens[of], 1)), 0)
        line = of[token]
        sizes = _list(block["sizes"], 0)
        starts = np.cumsum(sizes) - sizes
        before = np.append(of[0], line[:-1])
        sums = [np.add.reduceat(x, starts) for x in ((n[token] > 0).astype(np.int64), base[token],
                                                     word[token] + follows[before, line])]
        return pa.table([block["ids"][0].values, block["held_out"][0].values, pa.array(sizes), *map(pa.array, sums)],
                        schema=_SCORES)
    return score


def class_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text: str = "text", n_classes: int = 64,
                 rounds: int = 8, frequent_share: float = 2 ** -14, block_bytes: int = 1 << 23) -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    The model learns from the rows where ``held_out`` is false (or null). Both
    scores are log10 probabilities of the whole text with its end: the base by
    single words, with ``ADDED`` for each and one unknown word; ``score`` by
    classes. A null or empty text is an end alone. Repeated rows and null ids
    count like others, no rows give none, and without training texts every
    score is 0 or, by classes, that of equal chances.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "class-model")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    (rows.mapInArrow(_blocks(block_bytes), _BLOCK_DDL).withColumn("block", F.monotonically_increasing_id())
     .write.parquet(f"{path}/blocks"))
    blocks = spark.read.parquet(f"{path}/blocks")

    listed = blocks.select(F.inline(F.arrays_zip("words", "endings", "trained")))
    (listed.filter("trained > 0").groupBy("words").agg(F.sum("trained").alias("n"), F.min("endings").alias("ending"))
     .write.parquet(f"{path}/vocabulary"))
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    n_all, n_distinct, once, twice = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()

    # at most 1 / frequent_share words, and as many rows as there are endings
    frequent = (F.col("n") >= max(1, n_all * frequent_share)) | (F.col("words") == END)
    top = sorted(({END: 0} | {r.words: r.n for r in vocabulary.filter(frequent).select("words", "n").collect()}).items())
    units = Units(np.array([name for name, _ in top], np.int64))
    tokens, distinct = np.zeros(len(units)), np.zeros(len(units))
    tokens[:len(top)] = [n for _, n in top]
    distinct[:len(top)] = tokens[:len(top)] > 0
    for r in vocabulary.filter(~frequent).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        tokens[len(top) + r.ending], distinct[len(top) + r.ending] = r.n, r.v

    _neighbours(blocks, units).write.parquet(f"{path}/neighbours")
    start = np.empty(len(units), np.int64)
    start[np.argsort(-tokens, kind="stable")] = np.arange(len(units)) % n_classes
    classes, counts = exchange(spark.read.parquet(f"{path}/neighbours"), start, n_classes, rounds)

    alone = (counts.sum(0) + 1) / (counts.sum() + n_classes)
    follows = np.log10((counts + n_classes * alone) / (counts.sum(1, keepdims=True) + n_classes))
    discount = min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)
    score = _score(units, classes, follows, np.bincount(classes, tokens, n_classes),
                   np.bincount(classes, distinct, n_classes), discount, n_all, n_distinct)
    wanted = blocks.select(F.col("block").alias("in_block"), F.posexplode("words").alias("at", "words"))
    found = wanted.join(vocabulary, "words").select("in_block", "at", "n")
    scored = (blocks.drop("trained").groupBy("block").cogroup(found.groupBy("in_block"))
              .applyInArrow(score, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored.select("id", "held_out", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"),
                         "base_score", "score")
