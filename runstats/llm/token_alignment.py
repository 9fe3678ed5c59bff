"""Align the tokens of two tokenizers over the same text, and count which tokens meet.

One tokenizer is a byte-level BPE of the *tokenizers* library, the other a
SentencePiece model. Both report where their tokens stand, in characters and
in bytes. Those places are right wherever a token ends with a character. A
token that ends inside one (a part of a multibyte character, or a fallback to
single bytes) is placed by the length of its decoded bytes instead.

Neither joins what a single space parts, so a text falls into words that are
aligned once and then copied to every place. Texts are held in *blocks* of
some megabytes with the list of their distinct pairs of tokens; the pairs'
counts over all texts are found by joining those lists.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from runstats.llm.textbytes import pack_numbers, row_slices, unpack_numbers, utf8
from runstats.llm.token_counts import _processor
from runstats.session import scratch_path

_ALIGNERS: dict[int, Aligner] = {}

_BLOCK = pa.schema([
    ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int64())), ("words", pa.binary()), ("links", pa.binary()),
    ("links_of_word", pa.binary()), ("words_of_row", pa.binary()), ("ids", pa.list_(pa.int64())),
    *[(n, pa.list_(pa.int64())) for n in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.list_(pa.string()))])
_BLOCK_DDL = ("pairs array<bigint>, held array<bigint>, words binary, links binary, links_of_word binary, "
              "words_of_row binary, ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
              "n_links array<bigint>, groups_sha256 array<string>")
_RESULT = ("id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP[list(b".,;:!?")] = True


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for many numbers faster than hashing them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def word_cuts(data: np.ndarray, starts: np.ndarray, stops: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and whether each stands between visible characters, so that any may be its neighbours.

    Words start at each row's start, at each single space between two visible
    characters and, with ``stops``, at such a line break and at a stop behind an
    ASCII letter. White space beyond ASCII starts with the bytes C2, E1,
    E2 or E3; characters that start so never count as visible.
    """
    unsure = np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3])
    visible = (data > 32) & (data != 127)
    # by place between two bytes: what stands before it, and one byte on
    before = np.append(False, visible)
    before[2:] &= ~((data[1:] >= 128) & unsure[:-1])
    before[3:] &= ~((data[2:] >= 128) & unsure[:-2])
    behind = np.append(visible[1:] & ~unsure[1:], [False, False])[:len(data) + 1]
    space = (data == 32) | (stops & (data == 10))
    cut = space & before[:-1] & behind[:-1]
    if stops:
        cut[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    cut[starts] = True
    first = np.flatnonzero(cut)
    return first, space[first] & behind[first] & before[np.append(first[1:], len(data))[:len(first)]]


def _token_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte ends of tokens from their reported places and decoded sizes.

    A reported end holds where the token has a width and the next one starts
    there. Other tokens end as many bytes behind the last sure end as they and
    those between decode to.
    """
    sure = ends > begins
    sure[:-1] &= begins[1:] >= ends[:-1]
    decoded = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(sure, np.arange(len(ends)), -1))
    from_last = np.where(last >= 0, ends[last] - decoded[last], 0)
    return np.where(sure, ends, decoded + from_last)


class Aligner:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, a_definition: bytes, b_model: bytes):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.a = Tokenizer.from_buffer(a_definition)
        self.a.encode_special_tokens = True
        self.b, self.cuts = _processor(b_model)
        # the byte-level alphabet: visible characters stand for their own byte, the rest for the others in turn
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}
        assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet())
        self.a_bytes = {i: bytes(map(letters.__getitem__, t)) if set(t) <= set(letters) else t.encode()
                        for t, i in self.a.get_vocab().items()}
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        self.b_bytes = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in pieces}
        # words may be parted from stops and line breaks behind them where no piece joins the two
        self.stops = not any(re.search(rb"[A-Za-z][.,;:!?]|.\n|\n.", p, re.DOTALL) for p in self.b_bytes.values())
        most = max(*self.a_bytes, *self.b_bytes) + 1
        self.labels, self.most = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], pa.large_string()), most

    def _tokens_a(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        found = self.a.encode(text, add_special_tokens=False)
        own_ids = found.ids
        own = [self.a_bytes[i] for i in own_ids]
        # character places to byte places
        raw = np.frombuffer(text.encode(), np.uint8)
        at = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
        places = at[np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)]
        return np.array(own_ids, np.int64), _token_ends(places[:, 0], places[:, 1], np.fromiter(map(len, own), np.int64)), b"".join(own)

    def _tokens_b(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        found = self.b.encode(text[1:], return_type="proto", num_threads=1).pieces
        ids = [p.id for p in found]
        own = [self.b_bytes[i] for i in ids]
        begins, ends = np.array([p.begin for p in found]) + 1, np.array([p.end for p in found]) + 1
        begins[:1] = 0  # the space that the model adds
        return np.array(ids, np.int64), _token_ends(begins, ends, np.fromiter(map(len, own), np.int64)), b"".join(own)

    def _encoded(self, words: list[bytes]) -> Iterator[tuple | None]:
        """Tokens of neighbouring words as one text, in parts where bytes differ; None for a word that differs."""
        # what does not start with a space is encoded behind a letter, whose tokens are then taken away
        lead = b"" if words[0][:1] == b" " else b" a"
        text = b"".join([lead, *words])
        a, a_ends, a_text = self._tokens_a(text.decode())
        b, b_ends, b_text = self._tokens_b(text.decode())
        if a_text == b_text == text:
            in_a, in_b = a_ends > len(lead), b_ends > len(lead)
            yield a[in_a], a_ends[in_a] - len(lead), b[in_b], b_ends[in_b] - len(lead), [len(w) for w in words]
        elif len(words) == 1:
            yield None
        else:
            yield from self._encoded(words[:len(words) // 2])
            yield from self._encoded(words[len(words) // 2:])

    def align(self, words: list[bytes], regular: np.ndarray, together: int = 2000) -> Words:
        """Align distinct words; ``regular`` ones may be encoded side by side."""
        order = np.argsort(~regular, kind="stable")
        n = int(regular.sum())
        texts = [order[i:min(i + together, n)] for i in range(0, n, together)] + [order[i:i + 1] for i in range(n, len(order))]
        parts, sizes, at = [[np.zeros(0, np.int64)] for _ in range(4)], [], 0
        for text in texts:
            for found in self._encoded([words[i] for i in text.tolist()]):
                if found is None:
                    sizes.append(0)
                    continue
                for own, new in zip(parts, (found[0], found[1] + at, found[2], found[3] + at)):
                    own.append(new)
                sizes += found[4]
                at += sum(found[4])
        a, a_ends, b, b_ends = map(np.concatenate, parts)

        # between neighbouring ends of either, one token of each overlaps; a group ends where both do
        ends = _distinct(np.concatenate([a_ends, b_ends]))
        common = a_ends[np.append(b_ends, -1)[np.searchsorted(b_ends, a_ends)] == a_ends]
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        a_cut, b_cut = (np.searchsorted(e, common, "right") for e in (a_ends, b_ends))
        a_group, b_group = (np.searchsorted(common, e) for e in (a_ends, b_ends))
        a_place, b_place = np.arange(len(a)), np.arange(len(b))
        label = np.empty(len(a) + len(b), np.int64)
        label[a_place + np.append(0, b_cut)[a_group]] = a + self.most * (a_place + 1 == a_cut[a_group])
        label[b_place + a_cut[b_group]] = b + 2 * self.most * (b_place + 1 == b_cut[b_group])
        _, offsets, text = self.labels.take(pa.array(label)).buffers()

        stops = np.append(0, np.cumsum(np.array(sizes, np.int64)))
        n_a, n_b, n_groups, n_links = (np.searchsorted(e, stops, "right") for e in (a_ends, b_ends, common, ends))
        text_ends = np.frombuffer(offsets, np.int64, len(label) + 1)[n_a + n_b] if len(label) else np.zeros(len(stops), np.int64)
        groups = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(order), [None, pa.py_buffer(text_ends), text])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return Words(place, groups, np.diff([n_a, n_b, n_groups, n_links]).T, links)


@dataclass(frozen=True)
class Words:
    """Aligned words, in an order of their own."""

    place: np.ndarray  # of each word as it was given
    groups: pa.Array  # as text
    counts: np.ndarray  # tokens of both, groups and links; a word without any differs in its bytes
    links: np.ndarray  # of all words in order


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values, ``sizes`` at a time."""
    return np.diff(np.append(0, np.cumsum(values, 0))[np.append(0, np.cumsum(sizes))])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i]`` to ``starts[i] + sizes[i]`` of all ``i``, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _block(aligner: Aligner, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Align the rows of one block."""
    data, offsets = utf8(texts)
    full = np.diff(offsets) > 0
    # a space before every text
    data = np.insert(data, offsets[:-1][full], 32)
    starts = offsets[:-1][full] + np.arange(int(full.sum()))
    first, regular = word_cuts(data, starts, aligner.stops)
    if not aligner.cuts:
        first, regular = starts, np.zeros(len(starts), bool)
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [
        None, pa.py_buffer(np.append(first, len(data)).astype(np.int64)), pa.py_buffer(data)])
    coded = packed.dictionary_encode()
    word, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    is_regular = np.zeros(len(distinct), bool)
    is_regular[word] = regular
    found = aligner.align(distinct, is_regular)
    word, n_links = found.place[word], found.counts[:, 3]

    n_words = np.zeros(len(ids), np.int64)
    n_words[full] = np.diff(np.append(np.searchsorted(first, starts), len(first)))
    row = np.repeat(np.arange(len(ids)), n_words)
    # a text with a word that differs has no tokens at all
    differs = np.bincount(row, n_links[word] == 0, len(ids)) > 0
    word, row, n_words = word[~differs[row]], row[~differs[row]], np.where(differs, 0, n_words)
    sums = [_sums(c[word], n_words) for c in found.counts.T]
    _, ends, groups = found.groups.take(pa.array(word)).buffers() if len(word) else (None, np.zeros(1, np.int64), b"")
    ends, groups = np.frombuffer(ends, np.int64)[np.append(0, np.cumsum(n_words))].tolist(), memoryview(groups or b"")
    hashes = [hashlib.sha256(groups[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]

    pairs = pa.array(found.links).dictionary_encode()
    link = pairs.indices.to_numpy()
    own = _distinct(row * len(n_links) + word)
    own_row, own_word = np.divmod(own, max(len(n_links), 1))
    at = link[_spread((np.cumsum(n_links) - n_links)[own_word], n_links[own_word])]
    in_rows = _distinct(np.repeat(own_row, n_links[own_word]) * max(len(pairs.dictionary), 1) + at)
    held = np.bincount(in_rows % max(len(pairs.dictionary), 1), minlength=len(pairs.dictionary))
    lists = [pairs.dictionary, pa.array(held[:len(pairs.dictionary)]), ids, *map(pa.array, sums), pa.array(hashes, pa.string())]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in lists]
    numbers = [pa.array([pack_numbers(x)], pa.binary()) for x in (word, link, n_links, n_words)]
    return pa.RecordBatch.from_arrays([*lists[:2], *numbers, *lists[2:]], schema=_BLOCK)


def _aligned(a_definition: bytes, b_model: bytes, size: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (key := hash((a_definition, b_model))) not in _ALIGNERS:
            _ALIGNERS[key] = Aligner(a_definition, b_model)
        for batch in batches:
            for part in row_slices(batch["text"], size):
                yield _block(_ALIGNERS[key], batch["id"][part], batch["text"][part])
    return align


def _summed(block: pa.Table, found: pa.Table) -> pa.Table:
    """Every row's links by their pairs' counts over all texts."""
    word, link, links_of_word, words_of_row = (
        unpack_numbers(block[n][0].as_py()) for n in ("words", "links", "links_of_word", "words_of_row"))
    values = np.zeros((2, len(block["pairs"][0])), np.int64)
    values[:, found["at"].to_numpy()] = found["is_best"].to_numpy(), found["n"].to_numpy()
    sums = [pa.array(_sums(_sums(v[link], links_of_word)[word], words_of_row)) for v in values]
    ids, n_a, n_b, n_groups, n_links, digest = (
        block[n][0].values for n in ("ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"))
    return pa.table([ids, n_a, n_b, n_groups, n_links, *sums, digest],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text: str = "text",
                 block_bytes: int = 1 << 23) -> tuple[DataFrame, DataFrame]:
    """How the tokens of each row's text line up, and the pairs of tokens that meet.

    ``a_path`` is a byte-level tokenizer definition, ``b_path`` a SentencePiece
    model; both see the text behind one space. The first frame has one row per
    row of ``docs``: ``id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. A group ends where tokens of both end; a link is a token
    of each with bytes in common. ``n_best`` counts the links whose pair of
    ids is met in no fewer texts than any other pair of the first id, and
    ``count_sum`` adds those numbers of texts. The second frame is ``a, b, n,
    is_best``: every pair of ids with the number of texts that link it.

    Null and empty texts, and those that a tokenizer does not give back byte
    for byte, have zeros and no digest. Repeated rows and null ids count like
    others; no rows give none.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "alignment")
    with open(a_path, "rb") as a, open(b_path, "rb") as b:
        align = _aligned(a.read(), b.read(), block_bytes)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    (rows.mapInArrow(align, _BLOCK_DDL).withColumn("block", F.monotonically_increasing_id())
     .write.parquet(f"{path}/blocks"))
    blocks = spark.read.parquet(f"{path}/blocks")

    met = (blocks.select(F.inline(F.arrays_zip("pairs", "held"))).filter("held > 0")
           .groupBy("pairs").agg(F.sum("held").alias("n")))
    a_id = F.shiftright("pairs", 32).cast("int")
    # a window holds the pairs of one id: no more than the other tokenizer has ids
    best = F.max("n").over(Window.partitionBy("a"))
    met.withColumn("a", a_id).withColumn("is_best", (F.col("n") == best).cast("int")).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    wanted = blocks.select(F.col("block").alias("in_block"), F.posexplode("pairs").alias("at", "pairs"))
    found = wanted.join(pairs, "pairs").select("in_block", "at", "n", "is_best")
    aligned = blocks.drop("held").groupBy("block").cogroup(found.groupBy("in_block")).applyInArrow(_summed, _RESULT)
    return aligned, pairs.select("a", F.col("pairs").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n",
                                 (F.col("is_best") == 1).alias("is_best"))
