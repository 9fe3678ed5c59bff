"""Passages that recur in other texts with a few words changed.

Sampled runs of words are seeds; texts that share seeds are matched by chains
of them that keep their order in both texts. A chain may skip words at a cost
and the best one ending at each seed is looked up in a Fenwick tree. Chains
are then extended and aligned word by word. So that common passages do not
yield all pairs of texts, each text is matched with two others per seed: the
first and the last of all that have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from runstats.llm.textbytes import SLICE, range_hashes, row_slices, utf8, word_windows, words
from runstats.session import cut_lineage

SEED_WORDS = 5
#: One seed at least in so many neighbouring ones.
SEED_EVERY = 24
_PLACE = np.uint64((SLICE << 1) - 1)
#: Cost of a skipped word in either text; a seed is worth its words.
SKIP_COST = 0.1
#: Parts of one text that are cut out together.
ASKED_AT_ONCE = 1000
#: Chains that are extended together.
ALIGNED_AT_ONCE = 10_000


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes of the rows, and where each row begins."""
    data, offsets = utf8(texts)
    starts, ends = words(data, offsets)
    return range_hashes(data, starts, ends, fold=True), np.searchsorted(starts, offsets)


def seeds(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and hash of the sampled seeds: the smallest of each ``SEED_EVERY`` neighbours."""
    windows = word_windows(hashes, SEED_WORDS)
    # neighbourhoods that lie in one row
    whole = np.repeat(at[1:], np.diff(at)) - np.arange(at[-1]) >= SEED_WORDS + SEED_EVERY - 1
    low = [np.zeros(0, np.int64)]
    for i in range(0, len(windows) - SEED_EVERY + 1, SLICE):
        part = windows[i:i + SLICE + SEED_EVERY - 1]
        # the place in the lowest bits tells where the smallest one is
        least = part & ~_PLACE | np.arange(len(part), dtype=np.uint64)
        for step in (1, 2, 4, 8, SEED_EVERY - 16):
            least = np.minimum(least[:-step], least[step:])
        low.append(i + (least[whole[i:i + len(least)]] & _PLACE).astype(np.int64))
    low = np.unique(np.concatenate(low))
    # short rows have no full neighbourhood of their own; they give their smallest seed
    short = np.flatnonzero((np.diff(at) >= SEED_WORDS) & (np.diff(at) < SEED_WORDS + SEED_EVERY))
    own = [a + int(windows[a:b - SEED_WORDS + 1].argmin()) for a, b in zip(at[short].tolist(), at[short + 1].tolist())]
    low = np.union1d(low, np.array(own, np.int64)).astype(np.int64)
    row = np.searchsorted(at, low, "right") - 1
    inside = low + SEED_WORDS <= at[row + 1]
    row, low = row[inside], low[inside]
    return row, low - at[row], windows[low]


def _find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch["text"]):
            names, first = np.unique(batch["name"][rows].to_numpy(), return_index=True)
            row, place, seed = seeds(*_word_hashes(batch["text"][rows].take(pa.array(first))))
            yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(names[row]),
                                              pa.array(place.astype(np.int32))], names=["seed", "name", "place"])


class Best:
    """A Fenwick tree for the best score among all places up to a given one."""

    def __init__(self, n: int):
        self.tree = [(0.0, -1)] * (n + 1)

    def put(self, i: int, score: tuple[float, int]) -> None:
        while i < len(self.tree):
            if self.tree[i] < score:
                self.tree[i] = score
            i += i & -i

    def upto(self, i: int) -> tuple[float, int]:
        best = (0.0, -1)
        while i > 0:
            best = max(best, self.tree[i])
            i -= i & -i
        return best


def chains(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Chains of seeds at words ``a`` of one text and ``b`` of another: first and last word in both.

    The seed places are distinct pairs sorted by ``a``, then ``b``. Chains are
    taken from the best on; each seed belongs to one.
    """
    near = (np.diff(a) + np.diff(b)) * SKIP_COST < SEED_WORDS
    if len(a) == 1 or (np.diff(a - b) == 0).all() and near.all():
        return [(int(a[0]), int(a[-1]) + SEED_WORDS, int(b[0]), int(b[-1]) + SEED_WORDS)]
    _, rank = np.unique(b, return_inverse=True)
    a, b, rank = a.tolist(), b.tolist(), (rank + 1).tolist()
    tree, scores, before, waiting = Best(max(rank)), [], [], []
    for i, (x, y, r) in enumerate(zip(a, b, rank)):
        while waiting and a[waiting[0]] < x:  # seeds at the same word do not follow each other
            j = waiting.pop(0)
            tree.put(rank[j], (scores[j] + SKIP_COST * (a[j] + b[j]), j))
        score, j = tree.upto(r - 1)
        score -= SKIP_COST * (x + y)
        scores.append(SEED_WORDS + max(score, 0.0))
        before.append(j if score > 0 else -1)
        waiting.append(i)
    out, used = [], [False] * len(a)
    for i in sorted(range(len(a)), key=lambda i: -scores[i]):
        if not used[i]:
            j = first = i
            while j >= 0 and not used[j]:
                used[j], first = True, j
                j = before[j]
            out.append((a[first], a[i] + SEED_WORDS, b[first], b[i] + SEED_WORDS))
    return out


def _chain(table: pa.Table) -> pa.Table:
    rows = np.unique(np.stack([table[c].to_numpy() for c in ("name", "other", "place", "other_place")], 1), axis=0)
    cuts = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(1)) + 1
    out = [(int(g[0, 0]), int(g[0, 1]), *c) for g in np.split(rows, cuts) if len(g) for c in chains(g[:, 2], g[:, 3])]
    columns = np.array(out, np.int64).reshape(-1, 6).T
    return pa.table(list(columns), names=["name", "other", "start", "stop", "other_start", "other_stop"])


def _cut_words(margin: int):
    """The word hashes that each chain needs of a text, with some more on both sides."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[rows] for whole in batches for rows in row_slices(whole["text"])):
            hashes, at = _word_hashes(batch["text"])
            hashes = hashes.astype(np.uint32)
            wanted = batch["wanted"].flatten()
            chain, side, start, stop = (wanted.field(c).to_numpy() for c in ("chain", "side", "start", "stop"))
            row = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy())
            name = batch["name"].to_numpy()[row]
            low = np.maximum(start - margin, 0)
            n = np.minimum(at[row + 1] - at[row], stop + margin) - low
            ends = np.cumsum(n)
            i = 0
            while i < len(n):
                before = ends[i] - n[i]
                j = max(i + 1, int(np.searchsorted(ends, before + SLICE, "right")))
                part = slice(i, j)
                places = np.arange(before, ends[j - 1]) + np.repeat((at[row] + low - ends + n)[part], n[part])
                offsets = 4 * (np.append(before, ends[part]) - before).astype(np.int32)
                words = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(offsets), pa.py_buffer(hashes[places])])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c[part]) for c in (chain, side, name, low, start, stop)), words],
                    names=["chain", "side", "name", "low", "start", "stop", "words"])
                i = j
    return cut


def reach(words: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray, step: int) -> np.ndarray:
    """For each match, how many words to add to it: up to where equal ones most outnumber half of the others.

    ``a`` and ``b`` are the places in ``words`` of the next word on either
    side of the match, ``n`` how many there are, and ``step`` leads from one to
    the next.
    """
    if not n.any():
        return np.zeros(len(n), np.int64)
    on = np.arange(int(n.max()))
    at = lambda place: words[np.clip(place[:, None] + step * on, 0, len(words) - 1)]
    equal = (at(a) == at(b)) & (on < n[:, None])
    gain = np.cumsum(np.where(equal, 1, -2), 1)
    best = gain.argmax(1)
    return np.where(gain[np.arange(len(n)), best] > 0, best + 1, 0)


def edits(a: np.ndarray, b: np.ndarray) -> int:
    """Words to insert, delete or change between two passages, a column of the table in each integer."""
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    first = int(differ[0]) if len(differ) else short
    a, b = a[first:], b[first:]
    short -= first
    differ = np.flatnonzero(a[len(a) - short:] != b[len(b) - short:])
    same = short - int(differ[-1]) - 1 if len(differ) else short
    a, b = a[:len(a) - same], b[:len(b) - same]
    if not len(a) or not len(b):
        return max(len(a), len(b))
    masks: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    n = len(a)
    all_, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score = all_, 0, n
    for w in b.tolist():
        equal = masks.get(w, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more, less = down | ~(across | up) & all_, up & across
        score += bool(more & top) - bool(less & top)
        more, less = (more << 1 | 1) & all_, less << 1 & all_
        up, down = less | ~(across | more) & all_, more & across
    return score


def _align(min_words: int, min_similarity: float):
    def align(table: pa.Table) -> pa.Table:
        data, offsets = utf8(table["words"].combine_chunks())
        words = data.view(np.uint32)
        columns = {c: table[c].to_numpy() for c in ("chain", "side", "name", "low", "start", "stop")}
        columns |= {"from": offsets[:-1] // 4, "to": offsets[1:] // 4}
        order = np.lexsort([columns["side"], columns["chain"]])
        # repeated rows give the same side twice
        last = np.flatnonzero(np.diff(columns["chain"][order]) == 0)
        last = last[np.diff(columns["side"][order])[last] == 1]
        found = []
        for i in range(0, len(last), ALIGNED_AT_ONCE):
            a, b = ({c: x[order[last[i:i + ALIGNED_AT_ONCE] + k]] for c, x in columns.items()} for k in (0, 1))
            s, e, t, f = (x[c] - x["low"] + x["from"] for x in (a, b) for c in ("start", "stop"))
            left = reach(words, s - 1, t - 1, np.minimum(s - a["from"], t - b["from"]), -1)
            right = reach(words, e, f, np.minimum(a["to"] - e, b["to"] - f), 1)
            s, e, t, f = s - left, e + right, t - left, f + right
            to_a, to_b = a["low"] - a["from"], b["low"] - b["from"]
            long = np.minimum(e - s, f - t) >= min_words
            similarity = np.array([1 - edits(words[s:e], words[t:f]) / max(e - s, f - t)
                                   for s, e, t, f in zip(*(x[long].tolist() for x in (s, e, t, f)))])
            rows = [x[long] for x in (a["name"], b["name"], s + to_a, e + to_a, t + to_b, f + to_b)] + [similarity]
            found.append([x[similarity >= min_similarity] for x in rows])
        kinds = [np.int64] * 6 + [np.float64]
        return pa.table([np.concatenate([np.zeros(0, kind), *c]) for kind, c in zip(kinds, list(zip(*found)) or [()] * 7)],
                        names=["name", "other", "start_word", "stop_word", "other_start", "other_stop", "similarity"])
    return align


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = 50,
                    min_similarity: float = 0.75, margin: int = 64) -> DataFrame:
    """``id, other_id, start_word, stop_word, other_start, other_stop, similarity`` of passages found again.

    Every text that shares a passage of ``min_words`` words or more is listed,
    with the text it was matched with; copies of a text are listed over their
    whole length with the smallest id of that text, and that one with the largest. ``similarity`` is 1 less
    the share of words to change. Null and short texts have no passages; rows
    without an id are left out, and repeated rows count once.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).dropna()
            .withColumn("name", F.xxhash64("text")))
    found = cut_lineage(rows.select("name", "text").mapInArrow(_find_seeds, "seed long, name long, place int"))
    place = F.struct("name", "place")
    # written out, so that a seed of very many texts can be split in the join
    shared = cut_lineage(found.groupBy("seed").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                         .filter("first.name <> last.name"))
    others = F.explode(F.array("first", "last")).alias("other")
    pairs = (found.join(shared, "seed").select("name", "place", others).filter("name <> other.name")
             .select("name", F.col("place").cast("long"), F.col("other.name").alias("other"),
                     F.col("other.place").cast("long").alias("other_place")))
    chained = (pairs.groupBy(F.pmod(F.xxhash64("name", "other"), F.lit(4 * partitions)).alias("bucket"))
               .applyInArrow(_chain, "name long, other long, start long, stop long, other_start long, other_stop long"))
    # too short ones cannot grow to the least length within the margin
    chained = cut_lineage(chained.filter(F.col("stop") - F.col("start") + 2 * margin >= min_words)
                          .withColumn("chain", F.monotonically_increasing_id()))

    ids = cut_lineage(rows.select("id", "name", F.regexp_count("text", F.lit("[^ \t-\r]+")).cast("long").alias("n"))
                      .distinct())
    texts = ids.groupBy("name").agg(F.min("id").alias("id"), F.max("id").alias("last_id"))
    want = lambda side, name, start, stop: chained.select(
        F.col(name).alias("name"), F.struct("chain", F.lit(side).alias("side"), F.col(start).alias("start"),
                                            F.col(stop).alias("stop")).alias("w"))
    asked = want(0, "name", "start", "stop").unionByName(want(1, "other", "other_start", "other_stop"))
    # a text that very many others are matched with is asked in several rows
    rounds = asked.groupBy("name").agg(F.ceil(F.count("*") / ASKED_AT_ONCE).alias("rounds"))
    wanted = (asked.join(rounds, "name").groupBy("name", F.pmod(F.xxhash64("w.chain"), "rounds").alias("round"))
              .agg(F.collect_list("w").alias("wanted")).join(texts.select("name", "id"), "name"))
    sides = rows.join(wanted, ["name", "id"]).select("name", "text", "wanted").mapInArrow(
        _cut_words(margin), "chain long, side int, name long, low long, start long, stop long, words binary")
    passages = (sides.groupBy(F.pmod("chain", F.lit(4 * partitions)).alias("bucket"))
                .applyInArrow(_align(min_words, min_similarity),
                              "name long, other long, start_word long, stop_word long, other_start long, "
                              "other_stop long, similarity double"))

    own = (passages.join(texts.select(F.col("name").alias("other"), F.col("id").alias("other_id")), "other")
           .join(ids.select("id", "name"), "name").drop("name", "other"))
    other = texts.filter("id <> last_id").select("name", F.col("id").alias("first_id"), "last_id")
    copies = (ids.filter(F.col("n") >= min_words).join(other, "name")
              .withColumn("other_id", F.when(F.col("id") == F.col("first_id"), F.col("last_id")).otherwise(F.col("first_id")))
              .select("id", "other_id", F.lit(0).cast("long").alias("start_word"), F.col("n").alias("stop_word"),
                      F.lit(0).cast("long").alias("other_start"), F.col("n").alias("other_stop"),
                      F.lit(1.0).alias("similarity")))
    return own.select(copies.columns).unionByName(copies)
