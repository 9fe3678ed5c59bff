"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut into pre-tokens by a pattern and each pre-token is then
encoded by itself. Long texts are pre-tokenised in overlapping chunks, in
parallel. A chunk may begin inside a pre-token, but its boundaries soon fall
together with those of the chunk before it; from a shared boundary on, both
see the same text, so the text can be cut there. The pieces between such cuts
are encoded in parallel and their ids joined.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from runstats.llm.columns import unused

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How far the pattern looks behind the end of a match: the longest contraction.
LOOK_AHEAD = 3

_ENCODINGS: dict[int, object] = {}


def _encoding(ranks: bytes):
    import tiktoken

    if (key := hash(ranks)) not in _ENCODINGS:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    return _ENCODINGS[key]


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_text(text: Column, ranks: bytes) -> Column:
    """Each text's ids as little-endian unsigned 32-bit integers, binary; a null text has none."""
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoding(ranks)
        for texts in columns:
            yield pa.array([np.array(encoder.encode_ordinary(t.as_py() or ""), "<u4").tobytes() for t in texts],
                           pa.binary())

    encode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "binary")(text)


def decode_ids(ids: Column | str, ranks_path: str) -> Column:
    """The bytes of each row's ids joined, binary: the inverse of encoding. Null ids give no bytes."""
    ranks = _read(ranks_path)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoding(ranks)
        for rows in columns:
            yield pa.array([encoder.decode_bytes(np.frombuffer(r.as_py() or b"", "<u4").tolist()) for r in rows],
                           pa.binary())

    decode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "binary")(ids)


def boundaries(chunk: str, more: bool) -> list[int]:
    """Where pre-tokens of the chunk begin, by the pattern.

    With ``more`` text behind the chunk, boundaries which that text could
    still move are left out.
    """
    import regex

    out = []
    for m in regex.finditer(SPLIT_PATTERN, chunk):
        out.append(m.start())
        if more and (m.end() >= len(chunk) or m.start() > len(chunk) - LOOK_AHEAD):
            return out
    return [*out, len(chunk)]


def _chunks(size: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for no, start in enumerate(range(0, len(text), size)):
                    yield pa.RecordBatch.from_pydict(
                        {"key": [key], "no": [no], "start": [start], "chunk": [text[start:start + size + overlap]],
                         "more": [start + size + overlap < len(text)]},
                        pa.schema([("key", pa.string()), ("no", pa.int64()), ("start", pa.int64()),
                                   ("chunk", pa.string()), ("more", pa.bool_())]))
    return cut


def _zones(size: int, overlap: int):
    """Boundaries of a chunk, as places in the text, where it overlaps the one before and the one behind.

    Texts are never cut right behind white space: how the pattern parts a run
    of it depends on whether something follows.
    """
    def zones(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for chunks, starts, more in columns:
            left, right = [], []
            for chunk, start, m in zip(chunks.to_pylist(), starts.to_pylist(), more.to_pylist(), strict=True):
                at = boundaries(chunk, m)
                left.append([start + b for b in at if b <= overlap])
                right.append([start + b for b in at if b >= size and not chunk[b - 1].isspace()])
            kind = pa.list_(pa.int64())
            yield pa.StructArray.from_arrays([pa.array(left, kind), pa.array(right, kind)], names=["left", "right"])

    zones.__annotations__ = {"columns": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    return F.arrow_udf(zones, "left array<long>, right array<long>")


def encode_long_texts(texts: DataFrame, ranks: bytes, size: int, overlap: int) -> DataFrame:
    """``key, ids`` of long texts given as ``key, text``; a key stands for one text.

    Texts whose chunks nowhere fall into step within an overlap (one pre-token
    spans it) are encoded whole.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (texts.mapInArrow(_chunks(size, overlap), "key string, no long, start long, chunk string, more boolean")
              .repartition(partitions, "key", "no"))
    zoned = chunks.withColumn("zones", _zones(size, overlap)("chunk", "start", "more"))
    borders = zoned.select("key", "no", "zones.left", "zones.right")
    after = borders.select("key", (F.col("no") - 1).alias("no"), F.col("left").alias("next"))
    # the first boundary that a chunk shares with the next one; the last chunk has none
    ends = (borders.join(after, ["key", "no"], "left")
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
                "no", F.array_min(F.array_intersect("right", "next")).alias("end"), F.isnotnull("next").alias("inner"))))
                .alias("cuts"))
            .withColumn("whole", F.exists("cuts", lambda c: c.inner & c.end.isNull())))
    pieces = (ends.filter(~F.col("whole")).select("key", F.posexplode("cuts").alias("i", "cut"), "cuts")
              .select("key", F.col("cut.no").alias("no"), F.col("cut.end").alias("end"),
                      F.when(F.col("i") == 0, F.lit(0)).otherwise(F.get("cuts", F.col("i") - 1).end).alias("begin"))
              .join(chunks, ["key", "no"])
              .select("key", "no", F.expr("substring(chunk, int(begin - start + 1), "
                                          "int(coalesce(end, start + length(chunk)) - begin))").alias("piece")))
    whole = (ends.filter("whole").select("key").join(texts, "key")
             .select("key", F.lit(0).cast("long").alias("no"), F.col("text").alias("piece")))
    encoded = pieces.unionByName(whole).select("key", "no", F.hex(encode_text(F.col("piece"), ranks)).alias("ids"))
    return (encoded.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("no", "ids"))).alias("parts"))
            .select("key", F.unhex(F.array_join("parts.ids", "")).alias("ids")))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids",
           chunk_chars: int = 1 << 15, overlap_chars: int = 1 << 11) -> DataFrame:
    """The rows of ``docs`` with a binary column of token ids (little-endian unsigned 32-bit) for ``text``.

    ``ranks_path`` is a file of base64 tokens and ranks, read where the query
    is built. Texts over ``chunk_chars`` are encoded in overlapping chunks;
    equal long texts once. A null or empty text gets no ids. An existing
    column named ``ids`` is replaced; other columns and repeated rows stay.
    """
    ranks = _read(ranks_path)
    docs = docs.drop(ids)
    is_long = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    short = docs.filter(~is_long).withColumn(ids, encode_text(F.col(text), ranks))
    key = F.sha2(F.col(text), 256)
    long_texts = docs.filter(is_long).select(key.alias("key"), F.col(text).alias("text")).dropDuplicates(["key"])
    done = encode_long_texts(long_texts, ranks, chunk_chars, overlap_chars)
    long = docs.filter(is_long).alias("d")
    found_key, found_ids = unused(docs, "text_key", "text_ids")
    found = done.select(F.col("key").alias(found_key), F.col("ids").alias(found_ids))
    long = long.join(found, key == F.col(found_key)).select("d.*", F.col(found_ids).alias(ids))
    return short.unionByName(long)
