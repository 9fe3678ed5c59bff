"""Near-duplicate texts by the overlap of their word shingles, found exactly.

Texts with equal shingle sets count as one. A set can only be linked if enough
of its shingles also occur elsewhere, and those with the smallest hashes
already tell: so first the sets are found whose small hashes recur. What
remains falls into blocks of sets that share one of their rarest shingles, as
linked sets must. Within a block sets ask the inverted lists for others that
reach the required overlap: short lists are merged and counted, long ones only
probed for the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from runstats.llm.components import connected_components
from runstats.llm.textbytes import mixed, range_hashes, row_slices, utf8, word_windows, words
from runstats.session import cut_lineage

WORDS = 5
PERCENT = 75
#: Counts of a shingle stop here.
MOST = 255


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle hashes (64-bit), of ``WORDS`` words or of all if there are fewer.

    A-Z are read as a-z and words are parted by ASCII white space. A row
    without words gives none.
    """
    for rows in row_slices(texts):
        data, offsets = utf8(texts[rows])
        starts, ends = words(data, offsets)
        hashes = range_hashes(data, starts, ends, fold=True)
        windows = word_windows(hashes, WORDS)
        at = np.searchsorted(starts, offsets).tolist()
        for a, b in zip(at, at[1:]):
            if b - a >= WORDS:
                yield np.unique(windows[a:b - WORDS + 1])
            else:
                yield word_windows(hashes[a:b], b - a) if b > a else hashes[:0]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles, as a signed integer."""
    return int(mixed(np.atleast_1d(np.add.reduce(mixed(shingles ^ np.uint64(77)))
                                   + np.uint64(len(shingles)))).view(np.int64)[0])


def needed(n):
    """The least overlap of a set of ``n`` shingles with a set it is linked to."""
    return -(-PERCENT * n // 100)


def _seen(n):
    """Of a linked set's smallest hashes, so many are sure to be shared with the other set; grows with ``n``."""
    return 1 + n // 12


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch["text"])]
        n, name = zip(*sets) if sets else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["text_hash"], pa.array(n, pa.int64()), pa.array(name, pa.int64())],
            names=["id", "text_hash", "n", "name"])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of equal sorted keys."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(keys)))


def _shared(keys: np.ndarray, names: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of sorted (key, name) pairs: who shares a key with whom (the key's first name), and how many keys newly."""
    first, length = _runs(keys)
    hub, many = np.repeat(first, length), np.repeat(length > 1, length)
    pairs = np.stack([names[many], names[hub[many]]], 1)
    if not len(pairs):
        return (np.zeros(0, np.int64),) * 3
    pairs, inverse = np.unique(pairs, axis=0, return_inverse=True)
    return pairs[:, 0], pairs[:, 1], np.bincount(inverse.ravel(), ~known[many], len(pairs)).astype(np.int64)


_POSTINGS = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("names", pa.binary()), ("known", pa.binary())])


def _postings(buckets: int):
    """Small hashes with their sets, packed by bucket, each hash once per batch.

    Sets that share a hash within the batch are told apart here and travel as
    pairs without keys, so a hash of very many sets is no burden to one task.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names, seen = [], [], set()
            for s in shingle_sets(batch["text"]):
                if len(s) and (name := set_id(s)) not in seen:
                    seen.add(name)
                    n = len(s)
                    keys.append(s[:n - needed(n) + _seen(n)])
                    names.append(np.full(len(keys[-1]), name))
            if not keys:
                continue
            keys, names = np.concatenate(keys), np.concatenate(names)
            order = np.argsort(keys, kind="stable")
            keys, names = keys[order], names[order]
            a, b, count = _shared(keys, names, np.zeros(len(keys), bool))
            first, length = _runs(keys)
            keys, names, known = keys[first], names[first], length > 1
            bucket = (keys >> np.uint64(7)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            at = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(i, keys[o].tobytes(), names[o].tobytes(), known[o].tobytes())
                    for i, (x, y) in enumerate(zip(at, at[1:])) if len(o := order[x:y])]
            if len(a):
                pairs = np.stack([a, b, count], 1)
                rows += [(int(a[0] % buckets), b"", pairs.tobytes(), b"")]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _POSTINGS)],
                                             schema=_POSTINGS)
    return pack


def _recurring(table: pa.Table) -> pa.Table:
    """Pairs of sets that share a hash of this bucket, and those found before."""
    pairs = []
    keys, names, known = [], [], []
    for k, n, c in zip(*(table[x].to_pylist() for x in ("keys", "names", "known"))):
        if k:
            keys.append(np.frombuffer(k, np.uint64))
            names.append(np.frombuffer(n, np.int64))
            known.append(np.frombuffer(c, bool))
        else:
            pairs.append(np.frombuffer(n, np.int64).reshape(-1, 3))
    if keys:
        keys, names, known = np.concatenate(keys), np.concatenate(names), np.concatenate(known)
        order = np.lexsort([names, keys])
        keys, names, known = keys[order], names[order], known[order]
        # a copy of a set in another batch is the same set
        new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))
        kept = np.flatnonzero(new)
        known = np.logical_or.reduceat(known, kept)
        pairs.append(np.stack(_shared(keys[kept], names[kept], known), 1))
    found = np.concatenate(pairs) if pairs else np.zeros((0, 3), np.int64)
    return pa.table({"name": found[:, 0], "hub": found[:, 1], "n_keys": found[:, 2]})


class Lists:
    """Inverted lists from shingle to the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, self.key, self.count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.docs = owner[np.argsort(self.key, kind="stable")]
        self.start = np.cumsum(self.count) - self.count

    def linked(self, i: int) -> np.ndarray:
        """The sets linked with set ``i``, itself included."""
        lists = self.key[self.ends[i] - self.sizes[i]:self.ends[i]]
        size = int(self.sizes[i])
        least = needed(size)
        lists = lists[np.argsort(self.count[lists], kind="stable")]
        # the longest lists are set aside: a candidate must occur in enough of the others
        aside = least - 1
        merged, probed = lists[:size - aside], np.sort(lists[size - aside:])
        n = self.count[merged]
        at = np.arange(int(n.sum())) + np.repeat(self.start[merged] - (np.cumsum(n) - n), n)
        found, overlap = np.unique(self.docs[at], return_counts=True)
        fits = (self.sizes[found] >= least) & (needed(self.sizes[found]) <= size)
        found, overlap = found[fits], overlap[fits]
        for c, other in enumerate(found.tolist()):
            own = self.key[self.ends[other] - self.sizes[other]:self.ends[other]]
            overlap[c] += (own[np.minimum(np.searchsorted(own, probed), len(own) - 1)] == probed).sum()
        return found[100 * overlap >= PERCENT * (size + self.sizes[found] - overlap)]


def _links(table: pa.Table) -> pa.Table:
    """Links that join the sets of these blocks as all links would, one per set at most.

    In each block, one set is asked first and then every set that is not yet
    joined with it. Links among the joined ones change nothing any more, and
    those to other sets are found from there.
    """
    sets = list(shingle_sets(table["text"].combine_chunks()))
    names, block = table["name"].to_numpy(), table["block"].to_numpy()
    lists, root = Lists(sets), list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    order = np.lexsort([-lists.sizes, block])
    first, length = _runs(block[order])
    for f, n in zip(first.tolist(), length.tolist()):
        members = order[f:f + n].tolist()
        middle = members[n // 2]
        for at, i in enumerate([middle, *members]):
            if not at or top(i) != top(middle):
                for j in lists.linked(i).tolist():
                    root[top(j)] = top(i)
    tops = names[[top(i) for i in range(len(sets))]]
    other = tops != names
    return pa.table({"a": names[other], "b": tops[other]})


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts that carry the wanted sets, many to a row."""
    for batch in batches:
        for rows in row_slices(batch["text"]):
            names, texts = batch["name"][rows], batch["text"][rows]
            right = pa.array([len(s) > 0 and set_id(s) == name
                              for s, name in zip(shingle_sets(texts), names.to_pylist())], pa.bool_())
            names, texts = names.filter(right), texts.filter(right)
            ends = pa.array([0, len(names)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, names), pa.ListArray.from_arrays(ends, texts)],
                                             names=["names", "texts"])


def _by_bucket(sets: list[np.ndarray], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of a chunk and their counts, the order that sorts them by bucket, and where buckets begin."""
    keys, count = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
    bucket = (keys >> np.uint64(7)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return keys, count, order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _chunk_keys(buckets: int):
    """Every shingle of a chunk once, with its count there, packed by bucket.

    Six of a shingle's eight bytes will do, as the bucket tells more of it and
    the counts only serve to put shingles in an order.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in zip(batch["chunk"].to_pylist(), batch["texts"]):
                keys, count, order, at = _by_bucket(list(shingle_sets(texts.values)), buckets)
                six = keys[order].view(np.uint8).reshape(-1, 8)[:, 2:]
                count = np.minimum(count[order], MOST).astype(np.uint8)
                rows = [(i, chunk, six[x:y].tobytes(), count[x:y].tobytes())
                        for i, (x, y) in enumerate(zip(at.tolist(), at[1:].tolist())) if y > x]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(_KEYS.names, r)) for r in rows], _KEYS)
    return pack


_KEYS = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("often", pa.binary())])


def _count_keys(table: pa.Table) -> pa.Table:
    """How often each chunk's shingles of this bucket occur in all chunks, in the order in which they came."""
    packed = table["keys"].to_pylist()
    keys = np.zeros((sum(map(len, packed)) // 6, 8), np.uint8)
    keys[:, 2:] = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 6)
    _, inverse = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    total = np.bincount(inverse, np.frombuffer(b"".join(table["often"].to_pylist()), np.uint8))
    often = np.minimum(total, MOST).astype(np.uint8)[inverse]
    ends = np.cumsum([len(k) // 6 for k in packed]).tolist()
    return pa.table({"bucket": table["bucket"], "chunk": table["chunk"],
                     "often": pa.array([often[x:y].tobytes() for x, y in zip([0, *ends], ends)], pa.binary())})


def _rarest(buckets: int):
    """Of each set, the shingles of which a linked set has at least one, the rarest ones, unless no other set has them."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, texts, counts in zip(batch["names"], batch["texts"], batch["counts"].to_pylist()):
                sets = list(shingle_sets(texts.values))
                keys, _, order, at = _by_bucket(sets, buckets)
                often = np.zeros(len(keys), np.uint8)
                for c in counts:
                    often[order[at[c["bucket"]]:at[c["bucket"] + 1]]] = np.frombuffer(c["often"], np.uint8)
                found = []
                for s in sets:
                    n = often[np.searchsorted(keys, s)]
                    # ties go by hash, so that the order is the same for all sets
                    first = np.argsort(n, kind="stable")[:len(s) - needed(len(s)) + 1]
                    found.append(s[first[n[first] > 1]].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(names.values.to_numpy(), [len(k) for k in found]), pa.int64()),
                     pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))], names=["name", "key"])
    return pick


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", block_sets: int = 1 << 12) -> DataFrame:
    """One row per row of ``docs``: ``id, text_hash, n_shingles, component_id``.

    Texts are linked when their shingle sets have a Jaccard similarity of
    0.75 or more; ``component_id`` is the smallest id that links reach. A text
    without words is linked with nothing, a row without an id neither (its
    component is null). Equal shingles, and equal sets, are told by 64-bit
    hashes. ``text_hash`` is the text's ``xxhash64``; it tells rows of one id
    apart, whose texts are linked each for itself. Blocks over ``block_sets``
    sets are worked on in pairs of parts.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    found = cut_lineage(rows.withColumn("text_hash", F.xxhash64("text"))
                        .mapInArrow(_summary, "id long, text_hash long, n long, name long"))
    sets = found.filter("n > 0").groupBy("name").agg(F.min("id").alias("id"), F.first("n").alias("n"))

    recurring = cut_lineage(
        rows.mapInArrow(_postings(partitions), "bucket int, keys binary, names binary, known binary")
        .groupBy("bucket").applyInArrow(_recurring, "name long, hub long, n_keys long"))
    n = F.col("n")
    least_other = F.ceil(n * PERCENT / 100)
    alive = (recurring.groupBy("name").agg(F.sum("n_keys").alias("n_keys")).join(sets, "name")
             .filter((F.col("n_keys") >= 1 + F.floor(least_other / 12)) & F.isnotnull("id")).select("name", "id"))
    chunks = cut_lineage(rows.join(alive, "id").select("name", "text")
                         .mapInArrow(_chunks, "names array<long>, texts array<string>")
                         .withColumn("chunk", F.monotonically_increasing_id()))

    counts = (chunks.select("chunk", "texts")
              .mapInArrow(_chunk_keys(partitions), "bucket int, chunk long, keys binary, often binary")
              .groupBy("bucket").applyInArrow(_count_keys, "bucket int, chunk long, often binary")
              .groupBy("chunk").agg(F.collect_list(F.struct("bucket", "often")).alias("counts")))
    rare = cut_lineage(chunks.join(counts, "chunk").select("names", "texts", "counts")
                       .mapInArrow(_rarest(partitions), "name long, key long"))
    hubs = rare.groupBy("key").agg(F.min("name").alias("hub"), F.max("name").alias("last")).filter("hub <> last")
    blocks = connected_components(rare.join(hubs, "key").select("name", "hub"), "name", "hub")

    members = blocks.select(F.col("node").alias("name"), F.col("component").alias("block"))
    sizes = members.groupBy("block").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("parts"))
    texts = chunks.select(F.inline(F.arrays_zip(F.col("names").alias("name"), F.col("texts").alias("text"))))
    asked = (texts.join(members.join(sizes, "block"), "name")
             .withColumn("part", F.pmod(F.xxhash64("name"), "parts").cast("int")))
    pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda p: F.struct(F.least(p, "part").alias("x"), F.greatest(p, "part").alias("y")))
    tasks = asked.select("name", "block", "text", "parts", F.explode(pair).alias("pair"))
    key = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("block"), F.lit(4 * partitions))).otherwise(
        F.xxhash64("block", "pair"))
    links = (tasks.select(key.alias("task"), "name", "block", "text")
             .groupBy("task").applyInArrow(_links, "a long, b long"))
    joined = connected_components(links).withColumnRenamed("node", "name")

    least = joined.join(sets, "name").groupBy("component").agg(F.min("id").alias("least_id"))
    of_set = (sets.join(joined.join(least, "component"), "name", "left")
              .select("name", F.coalesce("least_id", "id").alias("component")))
    return (found.join(of_set, "name", "left")
            .select("id", "text_hash", F.col("n").alias("n_shingles"),
                    F.when(F.isnotnull("id"), F.coalesce("component", "id")).alias("component_id")))
