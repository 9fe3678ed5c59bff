import os

import pytest
from pyspark.sql import types as T

from made_texts import changed, prose

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       # columns with names that the operators also use
                       T.StructField("name", T.StringType()), T.StructField("id", T.LongType())])


@pytest.fixture()
def frame(spark):
    """Documents from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int | None, str | None]]:
    """Made-up documents: odd ones, copies, near copies, shared passages, licence lines and a long text."""
    base, passage = [prose(i, 120) for i in range(6)], prose(99, 90)
    rows: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "one"), (6, "One two three"), (7, "　é ß  x\x0by"),
        (8, "a b " * 300), (9, "line\nline\n\nline\n" * 4), (10, "# * $ < | > " * 20), (11, "<|endoftext|> don't we'll"),
        (12, "Licensed under the Apache License, Version 2.0. All rights\nreserved; CC-BY, cc by. ALL RIGHTS RESERVED"),
        (13, "licensed undr the apache licence version 2 0 accbyb general  public license"), (14, "x" * 3000)]
    rows += [(20 + i, b) for i, b in enumerate(base)] + [(30 + i, base[0]) for i in range(12)]
    rows += [(50 + i, changed(base[1], i, 0.02)) for i in range(15)]
    rows += [(70 + i, f"{prose(200 + i, 30)} {passage} {prose(300 + i, 40)}") for i in range(8)]
    rows += [(90, prose(7, 9000, 10**6)), (91, base[2]), (91, base[2]), (None, base[3]), (None, None)]
    return rows


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
