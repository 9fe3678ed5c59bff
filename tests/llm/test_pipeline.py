"""The corpus pipeline, stage by stage, over made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from made_texts import changed, prose
from runstats.llm import byte_bpe


def test_stages_keep_one_of_each_text(spark, frame):
    clean = [prose(i, 150, 10**6) for i in range(4)]
    passage = prose(50, 100, 10**6)
    rows = [(i, t) for i, t in enumerate(clean)] + [
        (10, clean[0]), (10, clean[0]), (11, changed(clean[1], 1, 0.01)), (12, None), (13, "too short"),
        (20, f"{prose(60, 90, 10**6)} {passage}"), (21, f"{prose(61, 90, 10**6)} {passage}")]
    docs, kept = frame(rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert docs.columns == frame([]).columns
    assert kept == [[0, 1, 2, 3, 10, 10, 11, 20, 21], [0, 1, 2, 3, 11, 20, 21], [0, 1, 2, 3, 20, 21], [0, 1, 2, 3, 20, 21]]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [texts[i] for i in range(4)] == clean
    assert passage[10:] not in texts[20] and passage[10:] not in texts[21]
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, "").collect()} == {0, 1, 2, 3, 20, 21}


def test_short_passages_are_removed(spark, frame):
    passage = prose(50, 55, 10**6)
    assert corpus_pipeline.PASSAGE_BYTES < len(passage) < 400
    own = [prose(60 + i, 90, 10**6) for i in range(3)]
    docs = frame([(0, f"{own[0]} {passage}"), (1, f"{passage} {own[1]}"), (2, own[2])])
    texts = {r.doc_id: r.text.strip() for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert texts == dict(enumerate(own))


def test_near_copy_leaves_other_text_of_its_id(spark, frame):
    first, other, third = (prose(i, 150, 10**6) for i in range(3))
    rows = [(1, first), (5, changed(first, 1, 0.01)), (5, other), (7, changed(other, 2, 0.01)), (8, third)]
    kept = corpus_pipeline.near_copies(spark, frame(rows), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, first), (5, other), (8, third)]


def test_extra_columns_keep_their_names_and_values(spark, frame, tokenizers):
    extra = ["measures", "_failed", "failed", "copy_id", "_id", "sha", "copy_hash", "_hash", "removed_spans", "kept_bytes",
             "span_name", "_span_name", "spans", "cut", "component_id", "keep_id", "text_hash", "text_key", "text_ids"]
    passage = prose(50, 100, 10**6)
    texts = [f"{prose(i, 90, 10**6)} {passage}" for i in range(3)]
    docs = frame(list(enumerate([*texts, texts[0], changed(texts[1], 1, 0.01)])))
    docs = docs.withColumns({c: F.lit(c) for c in extra})
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    rows = docs.collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2]
    assert all(r[c] == c for r in rows for c in extra)
    assert sorted(r.doc_id for r in corpus_pipeline.pack(spark, docs, "").collect()) == [0, 1, 2]
    encoded = byte_bpe.encode(docs, f"{tokenizers}/byte_bpe_multi_50k.tiktoken", chunk_chars=200, overlap_chars=50)
    assert all(r[c] == c for r in encoded.collect() for c in extra)
