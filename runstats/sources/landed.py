"""Landed run files: read, validate and turn into events.

A *landed-files* frame has one row per file version:

    path string, modified_at timestamp, content string

It comes from a folder (:func:`read_landed_files`) or from any table with
those columns.  The pipeline is

1. :func:`latest_versions` keeps names ending in ``.json`` (case-sensitive),
   skips hidden names (leading ``_`` or ``.``) and keeps the newest version
   of each path;
2. :func:`parse_run_files` checks that each content is exactly one JSON
   object of the run-document shape and gives each file a status;
3. :func:`accepted_events` flattens accepted files into the event table,
   :func:`ingest_audit` and :func:`quarantine` report the rest.

Only the fields in use are parsed, each as a ``VARIANT``: ``schema_of_variant``
gives its JSON type, so a number where text is expected or a timestamp written
as text are told apart from absent or null fields.  JSON is read strictly:
single-quoted texts and ``NaN`` are errors.  A rejected file is rejected as a
whole: it contributes no events.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

from runstats.operators.events import ID, SEQ, SOURCE, STATE, TS

STATUSES = ("ok", "corrupt", "missing_stats", "bad_event", "missing_id")

EVENT_STRUCT = "struct<id:string,state:string,utcTimeStamp:bigint>"
RUN_DOCUMENT_SCHEMA = f"id string, stats array<{EVENT_STRUCT}>"

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_landed_files(spark, folder: str, glob: str = "*.json", recursive: bool = True) -> DataFrame:
    """Read every matching file under ``folder`` whole, one row per file, zero-byte files included.

    Spark's file listing already skips names that start with ``_`` or ``.``;
    ``glob`` is matched, case-sensitively, against the file name only.  A
    folder that does not exist is an error.  Empty files have no
    ``modified_at``.
    """
    # Many small files open several times faster as binary files than as whole texts.
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    df = reader.load(folder)
    path = _plain_path("_metadata.file_path").alias("path")
    found = df.select(path, F.col("modificationTime").alias("modified_at"), F.col("content").cast("string").alias("content"))
    # Readers leave out files without bytes, but their listing, which the driver holds anyway, has them.
    # Without the content, the files themselves are not opened again.
    empty = _listed_files(df).select(_plain_path("value").alias("path")).join(df.select(path), "path", "left_anti")
    return found.unionByName(empty.select("path", F.lit(None).cast("timestamp").alias("modified_at"),
                                          F.lit("").alias("content")))


def _listed_files(df: DataFrame) -> DataFrame:
    """``df.inputFiles()`` as rows; the names stay in the JVM, since fetching them takes a call each."""
    jvm = df.sparkSession._jvm
    names = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    rows = df.sparkSession._jsparkSession.createDataset(names, jvm.org.apache.spark.sql.Encoders.STRING())
    # dealt out first, or the driver would work on every name itself while it plans
    return DataFrame(rows, df.sparkSession).repartition("value")


def _plain_path(uri: str) -> Column:
    """A file's path without the escapes of its URI, and with one slash where the URI names no host."""
    return F.url_decode(F.replace(F.regexp_replace(uri, "^([^:/]+):///", "$1:/"), F.lit("+"), F.lit("%2B")))


def file_name(path) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"[^/]*$", 0)


def is_run_file_name(path, suffix: str = ".json") -> Column:
    """Names ending in ``suffix`` exactly, not hidden (no leading ``_`` or ``.``)."""
    name = file_name(path)
    return name.endswith(suffix) & ~name.startswith("_") & ~name.startswith(".")


def latest_versions(files: DataFrame, suffix: str | None = ".json") -> DataFrame:
    """Keep, per path, the version with the latest ``modified_at``.

    Versions equal in path and modification time are copies, so which of them
    is kept does not matter.  ``max_by`` aggregates map-side, so a path with
    very many versions never gathers them in one place.
    """
    df = files
    if suffix is not None:
        df = df.where(is_run_file_name("path", suffix))
    return df.groupBy("path").agg(F.max("modified_at").alias("modified_at"),
                                  F.max_by("content", "modified_at").alias("content"))


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def decimal_text(number: Column) -> Column:
    """A number's text without exponent and empty fraction: ``1.5E3`` becomes ``1500``, ``1E-3`` becomes ``0.001``."""
    part = lambda i: F.regexp_extract(number, r"^(-?)(\d+)\.?(\d*)[eE]([-+]?\d+)$", i)
    digits = F.concat(part(2), part(3))
    point = F.length(part(2)) + part(4).try_cast("int")
    whole = F.when(point <= 0, "0").otherwise(F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0")))
    rest = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(
        F.substring(digits, point + 1, F.length(digits)))
    rest = F.regexp_replace(rest, "0+$", "")
    whole = F.regexp_replace(whole, r"^0+(?=\d)", "")
    text = F.concat(part(1), whole, F.when(rest == "", "").otherwise(F.concat(F.lit("."), rest)))
    return F.when(number.rlike("[eE]"), text).otherwise(F.regexp_replace(number, r"\.0+$", ""))


def parse_run_files(files: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """Parse and classify run files.

    Input: ``path, modified_at, content`` (one row per file).  Output adds
    ``status`` (the first rule that applies, in the order ``corrupt``,
    ``missing_stats``, ``bad_event``, ``missing_id``, ``ok``), the document id
    ``doc_id`` as text and ``stats`` as ``array<struct<id, state,
    utcTimeStamp>>`` with each event's own id (NULL when absent), or NULL when
    the file is corrupt.

    Only the fields in use are read, in the document and in its events, so
    neither long texts nor repeated keys elsewhere matter.  "Exactly one JSON
    object" is checked by parsing ``[content, {"_hash": h}]`` where ``h`` is a
    hash of the content: trailing text after the first value, such as a second
    concatenated document, makes that array invalid or moves ``h`` out of
    second place.

    ``fields`` names further text fields of the document to carry along, one
    column each; a value that is no text is NULL and rejects nothing.
    """
    h = F.xxhash64("content")
    event = "struct<id variant, state variant, utcTimeStamp variant>"
    wrapped = F.from_json(F.concat(F.lit("["), F.col("content"), F.lit(',{"_hash":'), h.cast("string"), F.lit("}]")),
                          f"array<struct<id variant, stats array<{event}>, _hash bigint"
                          f"{''.join(f', `{f}` variant' for f in fields)}>>", _STRICT)
    single = ((F.size("_w") == 2) & F.get("_w", F.lit(0)).isNotNull()
              & (F.get("_w", F.lit(1))["_hash"] == h))
    keep = list(files.columns)
    # Each stage is its own projection, so every variant expression is
    # evaluated once per row even where later rules use it several times.
    df = files.select(*keep, wrapped.alias("_w"))
    df = df.select(*keep, F.when(single, F.get("_w", F.lit(0))).alias("_doc"))
    carried = [F.when(_type_of(F.col("_doc")[f]) == "STRING", F.try_variant_get(F.col("_doc")[f], "$", "string")).alias(f)
               for f in fields]
    df = df.select(*keep, *carried, "_doc")
    keep += fields
    typed = F.transform("_doc.stats", lambda e: F.struct(
        e.isNotNull().alias("obj"), _type_of(e["id"]).alias("id_t"), _type_of(e["state"]).alias("state_t"),
        _type_of(e["utcTimeStamp"]).alias("ts_t"), F.try_variant_get(e["id"], "$", "string").alias("id"),
        F.try_variant_get(e["state"], "$", "string").alias("state"),
        F.try_variant_get(e["utcTimeStamp"], "$", "bigint").alias("utcTimeStamp")))
    df = df.select(*keep, "_doc", _type_of(F.col("_doc.id")).alias("_id_t"), typed.alias("_e"))

    def id_ok(t: Column) -> Column:
        return t.isNull() | (t == "VOID") | (t == "STRING") | _is_number(t)

    def other_number(t: Column) -> Column:
        return _is_number(t) & (t != "BIGINT")

    # Numbers that are no long are read once more, as text; such ids are rare.
    odd_ids = other_number(F.col("_id_t")) | F.exists("_e", lambda e: other_number(e["id_t"]))
    texts = F.when(odd_ids, F.from_json("content", "id string, stats array<struct<id string>>", _STRICT))
    # Where the parser gave no events, the field is absent, null or no array of objects.
    no_array = F.when(F.col("_doc").isNotNull() & F.col("_e").isNull(),
                      F.from_json("content", "stats string", _STRICT)["stats"].isNotNull())
    df = df.select(*keep, "_doc", "_id_t", "_e", texts.alias("_texts"), F.coalesce(no_array, F.lit(False)).alias("_no_array"))
    bad_field = F.exists("_e", lambda e: ~e["obj"]
                         | ~(e["state_t"].isNull() | e["state_t"].isin("VOID", "STRING"))
                         | ~(e["ts_t"].isNull() | e["ts_t"].isin("VOID", "BIGINT"))
                         | ~id_ok(e["id_t"]))
    corrupt = F.col("_doc").isNull() | ~id_ok(F.col("_id_t")) | F.col("_no_array") | F.coalesce(bad_field, F.lit(False))
    doc_id = F.when(other_number(F.col("_id_t")), decimal_text(F.col("_texts.id"))).otherwise(
        F.try_variant_get("_doc.id", "$", "string"))
    stats = F.transform("_e", lambda e, i: F.struct(
        F.when(other_number(e["id_t"]), decimal_text(F.get("_texts.stats", i)["id"])).otherwise(e["id"]).alias(ID),
        e["state"].alias(STATE), e["utcTimeStamp"].alias(TS)))
    df = df.select(*keep, corrupt.alias("_corrupt"), doc_id.alias("_doc_id"), stats.alias("_stats"))
    bad_event = F.exists("_stats", lambda e: e[STATE].isNull() | e[TS].isNull())
    missing_id = F.col("_doc_id").isNull() & F.exists("_stats", lambda e: e[ID].isNull())
    status = (F.when(F.col("_corrupt"), "corrupt").when(F.col("_stats").isNull(), "missing_stats")
              .when(bad_event, "bad_event").when(missing_id, "missing_id").otherwise("ok"))
    return df.select(*keep, status.alias("status"), F.when(~F.col("_corrupt"), F.col("_doc_id")).alias("doc_id"),
                     F.when(~F.col("_corrupt"), F.col("_stats")).alias("stats"))


def parse_latest(files: DataFrame, suffix: str | None = ".json", fields: tuple[str, ...] = ()) -> DataFrame:
    """``parse_run_files`` of each path's newest version.

    Files are parsed where they are read; only the parsed rows, and the text
    of rejected files, are shuffled to find the newest version.
    """
    named = files if suffix is None else files.where(is_run_file_name("path", suffix))
    parsed = parse_run_files(named.select("path", "modified_at", "content"), fields)
    row = F.struct("modified_at", "status", "doc_id", "stats", F.octet_length("content").cast("bigint").alias("n_bytes"), *fields,
                   F.when(F.col("status") != "ok", F.col("content")).alias("content"))
    # an empty file of a folder has no time, and no other version
    newest = parsed.groupBy("path").agg(F.max_by(row, F.coalesce("modified_at", F.timestamp_seconds(F.lit(0)))).alias("_p"))
    return newest.select("path", "_p.modified_at", "_p.content", "_p.n_bytes", "_p.status", "_p.doc_id", "_p.stats",
                         *[F.col("_p")[f].alias(f) for f in fields])


def scan_run_files(files: DataFrame) -> DataFrame:
    """The fixed-schema scan: one row per file with ``corrupt``, ``id`` and ``stats``."""
    parsed = parse_latest(files)
    return parsed.select(F.col("path").alias(SOURCE), (F.col("status") == "corrupt").alias("corrupt"),
                         F.col("doc_id").alias(ID), "stats")


def accepted_events(parsed: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """Events of accepted files, with the carried ``fields``: ``id`` is the event's own id, else the document's."""
    ok = parsed.where(F.col("status") == "ok")
    ex = ok.select(F.col("path").alias(SOURCE), "doc_id", *fields, F.posexplode("stats").alias("_pos", "_ev"))
    return ex.select(F.coalesce(F.col("_ev")[ID], F.col("doc_id")).alias(ID), SOURCE,
                     F.col("_pos").cast("bigint").alias(SEQ), F.col("_ev")[STATE].alias(STATE),
                     F.col("_ev")[TS].alias(TS), *fields)


def run_log(parsed: DataFrame) -> DataFrame:
    """What became of every file: its size, its status and, when accepted, how many events it gave."""
    return parsed.select(F.col("path").alias(SOURCE), "n_bytes", "status",
                         F.when(F.col("status") == "ok", F.size("stats")).cast("bigint").alias("n_events"))


def ingest_audit(parsed: DataFrame) -> DataFrame:
    """Per file: its status and, when accepted, how many events it gave."""
    return run_log(parsed).drop("n_bytes")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected files with their reason and untouched content, for inspection and replay."""
    return parsed.where(F.col("status") != "ok").select(
        F.col("path").alias(SOURCE), "modified_at", "status", "content")


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed files into accepted documents and rejected ones (with their status)."""
    ok = F.col("status") == "ok"
    return parsed.where(ok), parsed.where(~ok)


def read_runs(spark, folder: str, infer_schema: bool = False, glob: str = "*.json") -> DataFrame:
    """Run documents of a folder: ``source, status, id, stats`` per file.

    With ``infer_schema`` the folder is read by Spark's multi-line JSON
    reader, which infers the schema from the files in an extra pass and
    keeps unparseable files in ``_corrupt_record``; rows then carry whatever
    fields the files hold.
    """
    if infer_schema:
        return (spark.read.option("multiLine", True).option("pathGlobFilter", glob)
                .option("recursiveFileLookup", True).json(folder)
                .withColumn(SOURCE, F.col("_metadata.file_path")))
    # a folder holds each path once
    parsed = parse_run_files(read_landed_files(spark, folder, glob))
    return parsed.select(F.col("path").alias(SOURCE), "status", F.col("doc_id").alias(ID), "stats")


def land_events(files: DataFrame) -> DataFrame:
    """Landed files to the event table: newest version per path, accepted files only."""
    return accepted_events(parse_latest(files))


def glob_listing(files: DataFrame, suffix: str = ".json") -> DataFrame:
    """The files a folder read would take, with their size in UTF-8 bytes."""
    sized = files.select("path", "modified_at", F.octet_length("content").cast("bigint").alias("content"))
    return latest_versions(sized, suffix).withColumnRenamed("content", "n_bytes")


def infer_document_schema(files: DataFrame) -> str:
    """Infer a DDL schema from the parsed documents themselves.

    ``schema_of_variant_agg`` merges the JSON type of every document in one
    aggregation; only the resulting schema text reaches the driver.
    """
    docs = files.select(F.try_parse_json("content").alias("_v")).where(
        F.col("_v").isNotNull() & F.schema_of_variant("_v").startswith("OBJECT"))
    row = docs.agg(F.schema_of_variant_agg("_v").alias("s")).first()
    if row is None or row.s is None:
        return "struct<>"
    # Variant type names use OBJECT for what Spark's DDL calls STRUCT.
    return re.sub(r"\bOBJECT<", "STRUCT<", row.s)


def scan_run_files_inferred(files: DataFrame) -> DataFrame:
    """Parse run files with a schema inferred from their contents.

    Fields whose JSON type differs between files are kept as ``VARIANT``.
    Files that are not a single JSON object have NULL fields and
    ``corrupt = true``.
    """
    latest = latest_versions(files)
    schema = infer_document_schema(latest)
    parsed = parse_run_files(latest).select("path", "status")
    doc = latest.select("path", F.try_parse_json("content").alias("_v"))
    typed = doc.select("path", F.try_variant_get("_v", "$", schema).alias("_d"))
    out = typed.join(parsed, "path").select(F.col("path").alias(SOURCE), (F.col("status") == "corrupt").alias("corrupt"),
                                            F.when(F.col("status") != "corrupt", F.col("_d")).alias("_d"))
    return out.select(SOURCE, "corrupt", "_d.*")
