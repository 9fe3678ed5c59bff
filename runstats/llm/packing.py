"""Pack token sequences of documents into as few fixed-size training sequences as possible.

Texts are encoded once and cut into pieces no longer than a sequence. Pieces
are dealt over partitions, each packed by best-fit decreasing. Dual feasible
functions give a lower bound on the sequences that a partition's pieces need;
a partition that meets its bound is done. The pieces of the others are dealt
anew, together, and packed again, as long as that saves sequences.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from runstats.llm.textbytes import range_hashes, row_slices, utf8
from runstats.session import cut_lineage

_TOKENIZERS: dict[int, object] = {}
#: Encoded words by tokenizer.
_KNOWN: dict[int, KnownWords] = {}

_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
# all but those that are inside a contraction or a special token
_STOP[list(b"0123456789.,;:!?#$%&()*+-/=@[]^_{}~\"\\")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class KnownWords:
    """The ids of words encoded before, by the words' hashes; forgotten when there are more than ``most``.

    Kept in arrays, which need a fraction of what as many strings in a dict would.
    """

    def __init__(self, most: int = 1_000_000):
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.names, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def find(self, names: np.ndarray) -> np.ndarray:
        """The place of each name, or -1."""
        if not len(self.names):
            return np.full(len(names), -1)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, at, -1)

    def add(self, names: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """New words with their ids side by side."""
        order = np.argsort(names)
        at = np.searchsorted(self.names, names[order])
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.names = np.insert(self.names, at, names[order])
        self.begins, self.sizes = np.insert(self.begins, at, begins[order]), np.insert(self.sizes, at, sizes[order])
        self.ids = np.concatenate([self.ids, ids])


def _tokenizer(definition: bytes):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    if (key := hash(definition)) not in _TOKENIZERS:
        _TOKENIZERS[key] = Tokenizer.from_buffer(definition)
    return _TOKENIZERS[key]


def _encode_new(tokenizer, words: list[str], text: bytes, at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, and how many each has.

    Many words are encoded as one text, parted by a special token, unless the
    tokenizer has none or the texts hold it themselves.
    """
    special = [(i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items()
               if t.special and t.content.encode() not in text]
    if not special:
        encoded = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter((i for e in encoded for i in e), np.uint32, int(sizes.sum())), sizes
    mark, between = special[0]
    parts = [np.zeros(0, np.uint32)]
    for i in range(0, len(words), at_once):
        joined = between.join([*words[i:i + at_once], ""])
        parts.append(np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32))
    ids = np.concatenate(parts)
    marks = np.flatnonzero(ids == mark)
    return ids[ids != mark], np.diff(marks, prepend=-1) - 1


def _encode_words(tokenizer, words: pa.Array, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An array of ids, and where in it each of these different words begins and how many ids it has."""
    known = _KNOWN.setdefault(id(tokenizer), KnownWords())
    if len(known.names) > known.most:
        known.forget()
    data, offsets = utf8(words)
    names = range_hashes(data, offsets[:-1], offsets[1:])
    new = np.flatnonzero(known.find(names) < 0)
    if len(new):
        known.add(names[new], *_encode_new(tokenizer, words.take(pa.array(new)).to_pylist(), text))
    at = known.find(names)
    return known.ids, known.begins[at], known.sizes[at].astype(np.int64)


def _lowers(tokenizer) -> bool:
    """Whether the tokenizer reads A-Z as a-z."""
    return tokenizer.normalizer is not None and (
        tokenizer.normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase)


def _encode(tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the rows, and where each row starts.

    The tokenizer drops white space and never joins what it parts, nor a
    letter and a stop behind it, so the distinct words are encoded once and
    their ids copied to every place. Case is dropped first where the tokenizer
    does so, unless that makes a special token of other text.
    """
    data, offsets = utf8(texts)
    if _lowers(tokenizer):
        lower = _LOWER[data]
        text = lower.tobytes()
        if not any(t.content.encode() in text for t in tokenizer.get_added_tokens_decoder().values()):
            data = lower
    break_at = (data == 32) | (data == 10)
    first = ~break_at
    first[1:] &= break_at[:-1]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    first[row_starts] = ~break_at[row_starts]
    first[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    starts = np.flatnonzero(first)

    kept = np.concatenate([[0], np.cumsum(~break_at)])
    packed = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(kept[starts], kept[-1])), pa.py_buffer(data[~break_at].tobytes()))
    words = packed.dictionary_encode()
    ids, begins, sizes = _encode_words(tokenizer, words.dictionary, data.tobytes())

    word = words.indices.to_numpy()
    lengths = sizes[word]
    out_ends = np.cumsum(lengths)
    take = np.arange(int(lengths.sum())) + np.repeat(begins[word] - (out_ends - lengths), lengths)
    row_words = np.searchsorted(starts, offsets)
    return ids[take], np.concatenate([[0], out_ends])[row_words]


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int = 0, id_col: str = "doc_id",
                 text: str = "text", with_ids: bool = True, batch_bytes: int = 1 << 22) -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids_crc32, ids`` (``ids`` null unless ``with_ids``).

    A row of ``docs`` gives its text's ids and ``end_id``, cut every ``size``
    ids; ``ids`` are little-endian unsigned 32-bit integers. A null text gives
    ``end_id`` alone. The tokenizer must drop white space and split there.
    """
    with open(tokenizer_path, "rb") as f:
        definition = f.read()
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for part in row_slices(batch["text"], batch_bytes):
                ids, starts = _encode(tokenizer, batch["text"][part])
                rows = []
                for doc, a, b in zip(batch["id"][part].to_pylist(), starts, starts[1:], strict=False):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, at in enumerate(range(0, len(own), size)):
                        raw = own[at:at + size].tobytes()
                        rows.append((doc, piece, at, len(raw) // 4, zlib.crc32(raw), raw if with_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        cut, "id long, piece int, start long, length long, ids_crc32 long, ids binary")


def least_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    For each threshold t up to half the size, a piece over ``size - t`` counts
    as a whole sequence, one under t as nothing and any other by its length:
    what fits together still does, so the sum never exceeds the truth.
    """
    count = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    tokens = count * np.arange(size + 1)
    below, held = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(tokens)])
    t = np.arange(size // 2 + 1)
    whole = below[-1] - below[size - t + 1]
    between = held[size - t + 1] - held[t]
    return int((whole + -(-between // size)).max())


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece by best-fit decreasing.

    Open sequences are kept by their free room, with a bit set for each room
    that occurs, so the tightest fit is found in constant time.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fit = rooms >> n
        if fit:
            room = n + (fit & -fit).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b, used = size, used, used + 1
        bins[i], offsets[i] = b, size - room
        if left := room - n:
            by_room[left].append(b)
            rooms |= 1 << left
    return bins, offsets


def _pack_partition(size: int, round_no: int):
    kind = pa.schema([("item", pa.int64()), ("length", pa.int64()), ("sequence", pa.int64()), ("offset", pa.int64()),
                      ("gap", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        columns = [(b["item"].to_numpy(), b["length"].to_numpy()) for b in batches if len(b)]
        if not columns:
            return
        items, lengths = map(np.concatenate, zip(*columns))
        bins, offsets = best_fit(lengths, size)
        gap = int(bins.max()) + 1 - least_sequences(lengths, size)
        first = (round_no << 56) + (TaskContext.get().partitionId() << 32)
        yield from pa.Table.from_arrays([pa.array(items), pa.array(lengths), pa.array(bins + first), pa.array(offsets),
                                         pa.array(np.full(len(bins), gap))], schema=kind).to_batches()
    return pack


def pack_pieces(pieces: DataFrame, size: int, pieces_per_task: int = 1 << 18, max_rounds: int = 4) -> DataFrame:
    """``item, sequence, offset`` for pieces given as ``item`` (a distinct long) and ``length`` (1 to ``size``).

    A sequence holds at most ``size`` and its pieces lie side by side from 0.
    Partitions that reach their lower bound are final; the pieces of the rest
    are packed again in fewer, other partitions, until no gap is left, one
    partition holds them all, a round saves nothing or ``max_rounds`` is reached.
    """
    left, final, kept, used = pieces.select("item", "length"), [], None, 0
    count = left.count()
    for round_no in range(max_rounds):
        partitions = max(1, -(-count // pieces_per_task))
        packed = cut_lineage(left.repartition(partitions, F.xxhash64("item", F.lit(round_no)))
                             .mapInArrow(_pack_partition(size, round_no),
                                         "item long, length long, sequence long, offset long, gap long"))
        if kept is not None and packed.select("sequence").distinct().count() >= used:
            break
        final.append(packed.filter("gap = 0"))
        kept = packed.filter("gap > 0")
        used, count = kept.agg(F.count_distinct("sequence"), F.count("*")).first()
        if not count or partitions == 1:
            break
        left = kept.select("item", "length")
    done = reduce(DataFrame.unionByName, final, kept)
    return done.select("item", "sequence", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text: str = "text", with_ids: bool = True) -> DataFrame:
    """Every piece of every row with its place: the columns of ``token_pieces``, ``sequence`` and ``offset``.

    Repeated rows and null ids are packed like any other; no rows give none.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, size, end_id, id_col, text, with_ids)
                         .withColumn("item", F.monotonically_increasing_id()))
    return pieces.join(pack_pieces(pieces, size), "item").drop("item")
