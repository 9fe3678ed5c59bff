"""Token counts of whole texts by a SentencePiece model, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

_CUT = re.compile("(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
_PROCESSORS: dict[int, tuple] = {}


def _processor(model: bytes) -> tuple:
    """The model's processor, and whether its texts may be cut at a single space.

    They may when texts are encoded as they are behind one added space and no
    piece continues past a space: then each word is encoded by itself, and the
    added space stands for the one that the cut removes.
    """
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    if (key := hash(model)) not in _PROCESSORS:
        proto = pb.ModelProto()
        proto.ParseFromString(model)
        n = proto.normalizer_spec
        plain = (not n.precompiled_charsmap and n.add_dummy_prefix and not n.remove_extra_whitespaces
                 and n.escape_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix)
        joined = any("▁" in p.piece.lstrip("▁") for p in proto.pieces)
        _PROCESSORS[key] = sentencepiece.SentencePieceProcessor(model_proto=model), plain and not joined
    return _PROCESSORS[key]


def split_text(text: str, size: int) -> list[str]:
    """Cut a text at single spaces between ASCII letters or digits, about every ``size`` characters.

    The space at a cut is dropped. Without such a space the text stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > size and (m := _CUT.search(text, start + size)):
        pieces.append(text[start:m.start()])
        start = m.end()
    return [*pieces, text[start:]]


def _balanced(texts: list[str | None], size: int, cut: bool) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of about ``size`` characters in all, each piece with its text's row."""
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        for piece in split_text(text or "", size) if cut else [text or ""]:
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= size:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    if rows:
        yield rows, pieces


def token_count(text: Column | str, model_path: str, batch_chars: int = 1 << 18) -> Column:
    """The number of tokens of each text, long.

    ``model_path`` is read where the query is built; executors get its bytes.
    No begin, end or added tokens are counted, and strings that look like
    special tokens are ordinary text. Texts are encoded in batches of about
    ``batch_chars`` characters, and longer ones in pieces, so memory does not
    follow a text's length. A null or empty text has 0 tokens.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def lengths(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, cut = _processor(model)
        for texts in columns:
            n = np.zeros(len(texts), np.int64)
            for rows, pieces in _balanced(texts.to_pylist(), batch_chars, cut):
                np.add.at(n, rows, [len(ids) for ids in encoder.encode(pieces, num_threads=1)])
            yield pa.array(n)

    lengths.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(lengths, "long")(text)
