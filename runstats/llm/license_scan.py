"""Find licence notices in whole texts: stated phrases exactly, short notices with a few errors.

A text is read as its words in lower case, joined by single spaces, so line
breaks and punctuation do not matter. A notice that may hold ``k`` errors is
cut into ``k + 1`` parts: at least one of them must occur exactly. Those
parts are searched first, and only around a find does the fuzzy pattern
(which counts inserted, deleted and changed characters) decide.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from runstats.llm.textbytes import utf8

#: Phrases whose every place is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening or defining words of common licence notices, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "public-domain",
}

RESULT = ("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
          "labels array<string>, score double, "
          "spans array<struct<label string, first_word long, last_word long, errors int>>")

# ASCII bytes other than digits and letters part words; all others belong to them
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PARTS = np.ones(256, bool)
_PARTS[48:58] = _PARTS[65:91] = _PARTS[97:123] = False
_PARTS[128:] = False


def joined_words(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Each row as a line feed, a space and its lower-case words with a space behind each; and where rows start."""
    rows = len(offsets) - 1
    padded = np.full(len(data) + 3 * rows, 32, np.uint8)
    padded[np.arange(len(data)) + 3 * np.repeat(np.arange(rows), np.diff(offsets)) + 2] = np.where(_PARTS[data], 32, _LOWER[data])
    line = offsets[:-1] + 3 * np.arange(rows)
    padded[line] = 10
    keep = padded != 32
    keep[1:] |= padded[:-1] != 32
    starts = np.concatenate([[0], np.cumsum(keep)])[np.append(line, len(padded))]
    out = padded[keep]
    return out.tobytes(), starts


def places(text: bytes, part: bytes) -> Iterator[int]:
    """Every start of ``part``, overlapping ones too."""
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class Notice:
    """One notice, its exact parts and its fuzzy pattern."""

    def __init__(self, words: str, label: str, errors: int):
        import regex

        self.label, self.text, self.errors = label, words.encode(), errors
        cuts = [len(self.text) * i // (errors + 1) for i in range(errors + 2)]
        self.parts = [(self.text[a:b], a) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?b)(?<= )(?:" + regex.escape(self.text, special_only=True)
                                     + b"){e<=%d}(?= )" % errors)

    def find(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Start to (end, errors) of the notices in the joined words."""
        found: dict[int, tuple[int, int]] = {}
        for part, before in self.parts:
            done = 0
            for at in places(text, part):
                if at < done:
                    continue
                low = max(0, at - before - self.errors - 1, text.rfind(b"\n", 0, at))
                high = at - before + len(self.text) + self.errors + 1
                line = text.find(b"\n", at, high)
                m = self.pattern.search(text, low, line if line >= 0 else high)
                if m:
                    found[m.start()] = m.end(), sum(m.fuzzy_counts)
                    done = m.end()
        return found


def _scan(phrases: Mapping[str, str], notices: list[Notice], column: pa.Array) -> list[dict]:
    data, offsets = utf8(column)
    text, starts = joined_words(data, offsets)
    raw = np.frombuffer(text, np.uint8)
    spaces = np.concatenate([[0], np.cumsum(raw == 32)])
    row_spaces = spaces[starts[:-1]]
    # a row's own first space precedes its first word
    n_words = np.maximum(spaces[starts[1:]] - row_spaces - 1, 0)
    out = [{"n_words": int(n), "n_phrases": 0, "first_word": None, "last_word": None, "phrase_labels": set(),
            "labels": set(), "score": 0.0, "spans": []} for n in n_words]

    def word(row: int, at: int) -> int:
        return int(spaces[at] - row_spaces[row] - 1)

    for phrase, label in phrases.items():
        for at in places(text, b" %b " % phrase.encode()):
            row = int(np.searchsorted(starts, at, "right")) - 1
            r, first = out[row], word(row, at + 1)
            r["n_phrases"] += 1
            r["first_word"] = first if r["first_word"] is None else min(r["first_word"], first)
            r["last_word"] = first if r["last_word"] is None else max(r["last_word"], first)
            r["phrase_labels"].add(label)
            r["labels"].add(label)
            r["score"] = 1.0
            r["spans"].append({"label": label, "first_word": first, "last_word": first + phrase.count(" "),
                               "errors": 0})
    for notice in notices:
        for at, (end, errors) in notice.find(text).items():
            row = int(np.searchsorted(starts, at, "right")) - 1
            r = out[row]
            r["labels"].add(notice.label)
            r["score"] = max(r["score"], 1 - errors / len(notice.text))
            r["spans"].append({"label": notice.label, "first_word": word(row, at), "last_word": word(row, end - 1),
                               "errors": errors})
    for r in out:
        r["phrase_labels"], r["labels"] = sorted(r["phrase_labels"]), sorted(r["labels"])
        r["spans"].sort(key=lambda s: (s["first_word"], s["last_word"], s["label"]))
    return out


def scan_licenses(text: Column | str, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  letters_per_error: int = 15, batch_bytes: int = 1 << 22) -> Column:
    """A struct of what each text holds of licences.

    ``n_words``; the number of places of ``phrases`` and the first word of the
    earliest and latest (null without any); the labels of the phrases, and all
    labels with those of ``notices``; a score that is 1 less the share of
    wrong letters of the best find, 0 without one; and the spans by word. A
    notice may have one error for each ``letters_per_error`` of its letters.
    Phrases and notices are lower-case words with single spaces. A null text
    is an empty one: no words, no labels.
    """
    kind = pa.struct([("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("phrase_labels", pa.list_(pa.string())),
                      ("labels", pa.list_(pa.string())), ("score", pa.float64()),
                      ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                                    ("last_word", pa.int64()), ("errors", pa.int32())])))])
    phrases, notices = dict(phrases), dict(notices)

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns = [Notice(words, label, len(words) // letters_per_error) for words, label in notices.items()]
        for texts in columns:
            rows, low = [], 0
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            while low < len(texts):
                before = sizes[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(sizes, before + batch_bytes, "right")))
                rows += _scan(phrases, patterns, texts.slice(low, high - low))
                low = high
            yield pa.array(rows, kind)

    scan.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scan, RESULT)(text)
