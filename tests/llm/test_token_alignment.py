"""Token alignment against a token-by-token walk over the same texts."""

import base64
import hashlib
import os
from collections import Counter, defaultdict

from runstats.llm import token_alignment

# Made up for the test: characters that the tokenizers cut in parts, odd white space, and special strings.
ODD = ["漢字é ☃x  y z", " a b", "a▁b c", "  two", "tail  ", "<|endoftext|> <s> </s> x", "a  b  c", "x\n y\t z",
       "🙂🙃 👩‍👩‍👧 ok", "\x00 a \x7f b", "<0x41> q", "Привет мир как дела", "안녕 하세요 ", " ", "a ", "　x 　 y"]


def walk(a_parts, b_parts):
    """Links (places in both lists) and groups of two lists of byte strings with the same whole."""
    links, groups, i, j, start = [], [], 0, 0, (0, 0)
    a_end, b_end = len(a_parts[0]), len(b_parts[0])
    while True:
        links.append((i, j))
        step = (a_end <= b_end, b_end <= a_end)
        if a_end == b_end:
            groups.append((slice(start[0], i + 1), slice(start[1], j + 1)))
            start = i + 1, j + 1
        i, j = i + step[0], j + step[1]
        if i == len(a_parts):
            return links, groups
        a_end += step[0] and len(a_parts[i])
        b_end += step[1] and len(b_parts[j])


def test_alignment_matches_a_walk(frame, corpus, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer

    a_path, b_path = (os.path.join(tokenizers, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a, b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    # the same vocabulary, as bytes
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken")) as f:
        a_bytes = {int(i): base64.b64decode(t) for t, i in map(str.split, f)}

    rows, expected, texts_with = corpus + [(1000 + i, t) for i, t in enumerate(ODD)], [], Counter()
    for i, text in rows:
        a_ids = a.encode(f" {text or ''}", add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        a_parts = [a_bytes[n] for n in a_ids]
        b_parts = [bytes([int(p[3:5], 16)]) if b.is_byte(n) else p.replace("▁", " ").encode()
                   for n in b_ids for p in [b.id_to_piece(n)]]
        if not text or b"".join(a_parts) != f" {text}".encode() or b"".join(b_parts) != f" {text}".encode():
            expected.append((i, 0, 0, [], ""))
            continue
        links, groups = walk(a_parts, b_parts)
        links = [(a_ids[x], b_ids[y]) for x, y in links]
        texts_with.update(set(links))
        name = ";".join(f"{','.join(map(str, a_ids[x]))}|{','.join(map(str, b_ids[y]))}" for x, y in groups)
        expected.append((i, len(a_parts), len(b_parts), links, hashlib.sha256(name.encode()).hexdigest(), len(groups)))
    most = defaultdict(int)
    for (x, _), n in texts_with.items():
        most[x] = max(most[x], n)

    out, pairs = token_alignment.align_tokens(frame(rows), a_path, b_path, block_bytes=3000)
    got = Counter(tuple(r) for r in out.collect())
    assert got == Counter((i, n_a, n_b, *(groups or [0]), len(links), sum(texts_with[p] == most[p[0]] for p in links),
                           sum(texts_with[p] for p in links), digest) for i, n_a, n_b, links, digest, *groups in expected)
    assert {((r.a, r.b), r.n, r.is_best) for r in pairs.collect()} == {(p, n, n == most[p[0]]) for p, n in texts_with.items()}


def test_no_rows(frame, tokenizers):
    out, pairs = token_alignment.align_tokens(frame([]), os.path.join(tokenizers, "byte_bpe_50k.json"),
                                              os.path.join(tokenizers, "piece_bpe_32k.model"))
    assert out.collect() == pairs.collect() == []
