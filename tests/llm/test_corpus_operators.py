"""Each corpus operator against a plain version of what it promises, over small odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from made_texts import changed, prose
from pyspark.sql import functions as F

from runstats.llm import (byte_bpe, components, exact_dedup, fuzzy_passages, jaccard_join, license_scan, packing,
                          quality_rules, repeated_text, sharding, token_counts)


def by_row(rows):
    """Rows as a multiset, for tables with repeated rows and nulls."""
    return Counter(map(repr, rows))


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_shards_are_even_and_gapless(frame, corpus, shards):
    out = sharding.shuffle_into_shards(frame(corpus).repartition(5), shards, seed=4, rows_per_run=5).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert by_row((r.doc_id, r.text) for r in out) == by_row(corpus)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_counts_between_partitions_and_shards():
    rows = [5, 0, 17, 400, 1]
    drawn = np.array([sharding.draw_counts(rows, 4, seed) for seed in range(400)])
    assert (drawn.sum(2) == rows).all() and (drawn >= 0).all()
    assert (np.ptp(drawn.sum(1), axis=1) <= 1).all()
    # mean and variance of the hypergeometric law for the fourth partition
    n, k, total = 400, 423 / 4, 423
    assert abs(drawn[:, 3].mean() - n * k / total) < 0.3
    variance = n * (k / total) * (1 - k / total) * (total - n) / (total - 1)
    assert abs(drawn[:, 3, 0].var() - variance) < 0.25 * variance + 0.3


def test_license_places(frame, corpus):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    out = frame(corpus).select("text", license_scan.scan_licenses("text", batch_bytes=900).alias("l")).collect()
    for text, found in out:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = word.findall(low)
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert found.n_words == len(words)
        assert found.n_phrases == len(places)
        assert found.first_word == min((i for i, _ in places), default=None)
        assert found.last_word == max((i for i, _ in places), default=None)
        assert found.phrase_labels == sorted({label for _, label in places})
        assert set(found.phrase_labels) <= set(found.labels) and 0 <= found.score <= 1


def test_license_notices_with_errors(frame):
    rows = [(1, "Intro. Licensed undr the\nApache Licence, version 2.0"), (2, "licensed by nobody under any version"),
            (3, "REDISTRIBUTION and use in source and binary form, with or without modifications, are permitted")]
    out = {r.doc_id: r.l for r in frame(rows).select("doc_id", license_scan.scan_licenses("text").alias("l")).collect()}
    assert out[1].labels == ["apache-2.0"] and 0.9 < out[1].score < 1
    assert [(s.first_word, s.last_word) for s in out[1].spans] == [(1, 8)]
    assert out[2].labels == [] and out[3].labels == ["bsd"]


def test_byte_bpe_matches_library(frame, corpus, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe._encoding(byte_bpe._read(path))
    docs = byte_bpe.encode(frame(corpus), path, chunk_chars=500, overlap_chars=60)
    out = docs.select("doc_id", "text", "ids", byte_bpe.decode_ids("ids", path).alias("bytes")).collect()
    assert by_row((r.doc_id, r.text) for r in out) == by_row(corpus)
    for r in out:
        assert np.frombuffer(r.ids, "<u4").tolist() == encoder.encode_ordinary(r.text or "")
        assert bytes(r.bytes) == (r.text or "").encode()


def test_chunks_never_end_behind_white_space(frame, tokenizers):
    import itertools

    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe._encoding(byte_bpe._read(path))
    # made up for the test: every pair of kinds of white space, before each place where a chunk may end
    kinds = " \t\n\r\x0b\x0c\x85\xa0\u1680\u2003\u2028\u3000"
    rows = [(i, f"ab{a}{b}" * 60) for i, (a, b) in enumerate(itertools.product(kinds, kinds))]
    out = byte_bpe.encode(frame(rows), path, chunk_chars=40, overlap_chars=16).collect()
    assert len(out) == len(rows)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == encoder.encode_ordinary(r.text) for r in out)


@pytest.mark.parametrize("most_stretches", [3, 4096])
def test_repeated_bytes_are_removed(frame, corpus, most_stretches):
    passage = prose(98, 70)
    corpus = corpus + [(600 + i, f"{prose(600 + i, 60)} {passage} {prose(700 + i // 2, 60)}") for i in range(12)]
    out = repeated_text.without_repeats(frame(corpus), most_stretches=most_stretches).collect()
    texts = [(t or "").encode() for _, t in corpus]
    count = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))

    def kept(text):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if count[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        return bytes(np.frombuffer(text, np.uint8)[~gone]), int((np.diff(np.append(False, gone).astype(int)) == 1).sum())

    assert by_row((r.doc_id, bytes(r.kept_bytes), len(r.removed_spans)) for r in out) == by_row(
        (i, *kept(t)) for (i, _), t in zip(corpus, texts))


@pytest.mark.parametrize("most_stretches", [1, 1 << 12])
def test_repeated_strings_of_another_size(frame, corpus, most_stretches):
    out = repeated_text.without_repeats(frame(corpus), most_stretches=most_stretches, size=100).collect()
    texts = [(t or "").encode() for _, t in corpus]
    count = Counter(t[i:i + 100] for t in texts for i in range(len(t) - 99))
    gone = [sorted({i + k for i in range(len(t) - 99) if count[t[i:i + 100]] > 1 for k in range(100)}) for t in texts]
    assert by_row((r.doc_id, [k for s in r.removed_spans for k in range(s.start, s.stop)]) for r in out) == by_row(
        (i, g) for (i, _), g in zip(corpus, gone))


def test_token_counts_match_library(frame, corpus, tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    out = frame(corpus).select("text", token_counts.token_count("text", path, batch_chars=200).alias("n")).collect()
    assert [r.n for r in out] == [len(encoder.encode(r.text or "")) for r in out]


def test_packing_encodes_each_word_once(tokenizers, monkeypatch):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    # made up for the test: text that turns into a special token when its case is dropped
    texts = ["Don't count%% TWICE, é\u0301=3", "ABC<|ENDOFTEXT|>abc", "x<|endoftext|>Y", None, "(a)B[c]1d_E 'LL"]
    for rows in (texts, texts[:1] + texts[-1:]):
        ids, starts = packing._encode(encoder, pa.array(rows))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
            encoder.encode(t or "", add_special_tokens=False).ids for t in rows]
    encoded = []
    encode = packing._encode_new
    monkeypatch.setattr(packing, "_encode_new", lambda t, words, text: encoded.extend(words) or encode(t, words, text))
    for text in ("some words here", "Some WORDS; here%", "here: some1"):
        packing._encode(encoder, pa.array([text]))
    assert sorted(encoded) == ["%", "1", ":", ";", "here", "some", "words"]


def test_packing(frame, corpus, tokenizers):
    from tokenizers import Tokenizer

    path, size = os.path.join(tokenizers, "word_bpe_49k.json"), 256
    encoder = Tokenizer.from_file(path)
    out = packing.pack_documents(frame(corpus), path, size).collect()
    ids = lambda t: [*encoder.encode(t or "", add_special_tokens=False).ids, 0]
    pieces = [(i, k, at, tuple(all_ids[at:at + size])) for i, t in corpus
              for all_ids in [ids(t)] for k, at in enumerate(range(0, len(all_ids), size))]
    assert by_row((r.id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in out) == by_row(pieces)
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *[n for _, n in places]])[:-1].tolist()
        assert sum(n for _, n in places) <= size
    assert len(sequences) <= packing.least_sequences(np.array([r.length for r in out]), size) + 1


def test_packing_in_rounds(spark):
    rng = np.random.default_rng(1)
    lengths = rng.integers(30, 100, 3000).tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    out = packing.pack_pieces(pieces, 100, pieces_per_task=400).collect()
    used = Counter()
    for r in out:
        used[r.sequence] += lengths[r.item]
    assert sorted(r.item for r in out) == list(range(3000)) and max(used.values()) <= 100
    assert packing.least_sequences(np.array(lengths), 100) <= len(used) <= 1.1 * sum(lengths) / 100 + 300


def near_groups(rows):
    """Components by comparing all pairs of texts."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    top = {i: i for i in sets}
    for _ in sets:
        before = dict(top)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    top[i] = min(top[i], top[j])
        if top == before:
            break
    return {i: (i, len(sets[i]), top[i]) for i in sets}


@pytest.mark.parametrize("block_sets", [4, 4096])
def test_near_duplicates_match_all_pairs(frame, corpus, block_sets):
    rows = [r for r in corpus if r[0] is not None]
    rows += [(400 + i, changed(prose(500, 60), i, 0.035)) for i in range(25)]
    out = jaccard_join.near_duplicates(frame([*rows, (None, rows[20][1])]).repartition(3), block_sets=block_sets).collect()
    want = near_groups(rows)
    assert by_row((r.id, r.n_shingles, r.component_id) for r in out if r.id is not None) == by_row(want[i] for i, _ in rows)
    assert [r.component_id for r in out if r.id is None] == [None]


def test_shared_passages(frame, corpus):
    passage = prose(77, 120)
    rows = [r for r in corpus if r[0] is not None] + [
        (500, f"{prose(1000, 50)} {passage}"), (501, f"{changed(passage, 5, 0.04)} {prose(1001, 200)}")]
    found = fuzzy_passages.shared_passages(frame([*rows, (None, passage)])).collect()
    listed = {r.id for r in found}
    assert {500, 501} <= listed and {20, *range(30, 42), *range(50, 65), *range(70, 78)} <= listed
    assert not listed & {1, 2, 3, 4, 5, 6, 7, 23, 24, 25, 90}
    own = next(r for r in found if r.id == 500 and r.other_id == 501)
    assert abs(own.start_word - 50) <= 3 and abs(own.stop_word - 170) <= 3 and own.similarity > 0.85


def test_word_edits_and_chains():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            diagonal, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
        return row[-1]

    rng = np.random.default_rng(3)
    for _ in range(60):
        a, b = rng.integers(0, 4, rng.integers(1, 90)), rng.integers(0, 4, rng.integers(1, 90))
        assert fuzzy_passages.edits(a, b) == plain(a.tolist(), b.tolist())
    a, b = np.array([0, 10, 20, 25, 40, 900]), np.array([100, 110, 5, 125, 141, 7])
    assert (0, 45, 100, 146) in fuzzy_passages.chains(a, b)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(frame, corpus, keep):
    out = exact_dedup.duplicate_groups(frame(corpus), keep=keep).collect()
    groups = defaultdict(list)
    for i, text in corpus:
        groups[text or ""].append(i)
    pick = {"smallest": min, "largest": max}[keep]
    assert by_row(map(tuple, out)) == by_row(
        (i, pick((k for k in groups[t or ""] if k is not None), default=None), len(groups[t or ""]),
         hashlib.sha256((t or "").encode()).hexdigest()) for i, t in corpus)


def test_quality_measurements(frame, corpus):
    entries = quality_rules.ledger(frame(corpus)).collect()
    for r in entries:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(lines), len(repeated))
        assert tuple(r.measures[m] for m in quality_rules.MEASURES) == want
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert bool(r.failed_rules & quality_rules.mask("base")) == failed


def test_rule_ablations(frame, corpus):
    entries = quality_rules.ledger(frame(corpus))
    failed = [r.failed_rules & quality_rules.mask("v1") for r in entries.collect()]
    out = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablations(entries, "v1").collect()}
    assert out == {r.name: (sum(bool(f >> r.bit & 1) for f in failed), failed.count(1 << r.bit))
                   for r in quality_rules.RULES}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 7), (200, 129)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys([*range(100, 130), 200], 100)}


def test_empty_tables(frame, tokenizers):
    empty = frame([])
    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    assert sharding.shuffle_into_shards(empty, 4).collect() == []
    assert byte_bpe.encode(empty, ranks).collect() == []
    assert repeated_text.without_repeats(empty).collect() == []
    assert packing.pack_documents(empty, os.path.join(tokenizers, "word_bpe_49k.json")).collect() == []
    assert jaccard_join.near_duplicates(empty).collect() == []
    assert fuzzy_passages.shared_passages(empty).collect() == []
    assert exact_dedup.duplicate_groups(empty).collect() == []
    assert quality_rules.ledger(empty).select(F.col("failed_rules")).collect() == []
    assert {tuple(r)[1:] for r in quality_rules.ablations(quality_rules.ledger(empty), "v1").collect()} == {(0, 0)}
