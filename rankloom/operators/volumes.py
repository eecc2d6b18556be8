"""Per-term volume statistics: for each term, its total occurrences and its count per volume.

A *volume* is a non-empty file whose name ends in ``.txt`` or ``.txt.gz`` and does
not start with ``_`` or ``.``; gzip content is decompressed, text is UTF-8. Tokens are
maximal non-empty runs of characters other than space and line feed (tabs, CR and
punctuation stay inside tokens; case and Unicode form are kept).

A record is ``(term, count, volume_ids MAP<volume, occurrences>)``. Updates set one
volume's entry and leave ``count`` alone; a term without a record starts from count 0
and an empty map. The flat form ``(term, volume_id, occurrences)`` is what the jobs
shuffle; maps are only built for output, with entries sorted by volume id.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.operators.ordering import top_k

HIDDEN = r"^[_.]"
TEXT_NAME = r"\.txt(\.gz)?$"


def file_name(path="path") -> Column:
    return F.element_at(F.split(F.col(path) if isinstance(path, str) else path, "/"), -1)


def skip_reason(files: DataFrame) -> DataFrame:
    """Files the index leaves out, with the first reason that applies: hidden, empty, not_text."""
    name = file_name()
    reason = (F.when(name.rlike(HIDDEN), F.lit("hidden"))
              .when(F.col("length") == 0, F.lit("empty"))
              .when(~name.rlike(TEXT_NAME), F.lit("not_text")))
    return files.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def volumes(files: DataFrame) -> DataFrame:
    """The files that are volumes: ``(path, content)``."""
    name = file_name()
    return files.where((F.col("length") > 0) & ~name.rlike(HIDDEN) & name.rlike(TEXT_NAME)).select("path", "content")


def gunzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress ``(path, content)`` rows, one file in memory at a time."""
    for batch in batches:
        for path, content in zip(*batch.columns):
            yield pa.RecordBatch.from_arrays([pa.array([path.as_py()], pa.string()),
                                              pa.array([gzip.decompress(content.as_py())], pa.binary())], ["path", "raw"])


def volume_texts(files: DataFrame) -> DataFrame:
    """``(path, text, bytes)``: each volume's decompressed UTF-8 text and its decompressed length.

    Plain files are decoded on the JVM; only the gzip ones pass through Python.
    """
    vols = volumes(files)
    gz = F.col("path").rlike(r"\.gz$")
    plain = vols.where(~gz).select("path", F.col("content").alias("raw"))
    packed = vols.where(gz).mapInArrow(gunzip, "path string, raw binary")
    both = plain.unionByName(packed)
    return both.select("path", F.decode("raw", "UTF-8").alias("text"), F.octet_length("raw").cast("bigint").alias("bytes"))


def tokens(texts: DataFrame) -> DataFrame:
    """One row per token occurrence: ``(volume_id, term)``."""
    return texts.select(F.col("path").alias("volume_id"), F.explode(F.split("text", "[ \n]+")).alias("term")).where(
        F.col("term") != "")


def term_volume_entries(files: DataFrame) -> DataFrame:
    """Flat index: one row per (term, volume) where the term occurs, with its occurrences."""
    return tokens(volume_texts(files)).groupBy("term", "volume_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"))


def records_from_entries(entries: DataFrame) -> DataFrame:
    """Records ``(term, count, volume_ids)`` from flat entries; map entries sorted by volume id."""
    return entries.groupBy("term").agg(
        F.sum("occurrences").cast("bigint").alias("count"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("volume_id", "occurrences")))).alias("volume_ids"))


def merge_records(records: DataFrame) -> DataFrame:
    """Bring together records of different volumes: one per term, with the counts added and the maps joined."""
    entries = F.flatten(F.collect_list(F.map_entries("volume_ids")))
    return records.groupBy("term").agg(F.sum("count").cast("bigint").alias("count"),
                                       F.map_from_entries(F.array_sort(entries)).alias("volume_ids"))


def volume_counts(df: DataFrame, keys: list[str], volume: str) -> DataFrame:
    """Generic records from raw rows: per key, total rows and a map of rows per volume."""
    per_volume = df.groupBy(*keys, F.col(volume).cast("string").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return per_volume.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("_v", "_n")))).alias("volume_ids"))


def volume_index(files: DataFrame) -> DataFrame:
    """Records of every term over all volumes."""
    return records_from_entries(term_volume_entries(files))


TERM = ("term",)


def flat_from_records(records: DataFrame, keys=TERM) -> DataFrame:
    """Flat state ``(*keys, volume_id, occurrences, update_id, count)`` of records.

    ``update_id`` is the id of the update that set the entry (null for counted ones). The
    ``count`` values of a key add up to its record's count. A record with an empty map is a
    row without a volume.
    """
    entries = records.select(*keys, "count", F.posexplode_outer("volume_ids").alias("_pos", "volume_id", "occurrences"))
    return entries.select(
        *keys, "volume_id", F.col("occurrences").cast("bigint").alias("occurrences"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.when(F.coalesce("_pos", F.lit(0)) == 0, F.col("count")).cast("bigint").alias("count"))


def flat_from_entries(entries: DataFrame) -> DataFrame:
    """The flat state of counted entries ``(term, volume_id, occurrences)``."""
    return entries.select("term", "volume_id", "occurrences", F.lit(None).cast("bigint").alias("update_id"),
                          F.col("occurrences").alias("count"))


def latest_updates(updates: DataFrame, keys=TERM) -> DataFrame:
    """Per (key, volume): the value of the greatest update id (redelivered copies are identical)."""
    return updates.groupBy(*keys, "volume_id").agg(
        F.max_by("value", "update_id").cast("bigint").alias("value"),
        F.max("update_id").cast("bigint").alias("update_id"))


def upsert_entries(flat: DataFrame, updates: DataFrame, keys=TERM) -> DataFrame:
    """Apply updates to a flat state; an entry changes only for an update newer than the one that set it.

    Keyed by (key, volume), so a key present in many volumes spreads over many join keys,
    and applying the same updates twice, or an older batch late, changes nothing.
    """
    latest = latest_updates(updates, keys).select(
        *keys, "volume_id", F.col("value").alias("_value"), F.col("update_id").alias("_uid"))
    merged = flat.join(latest, [*keys, "volume_id"], "full")
    newer = F.col("_uid").isNotNull() & (F.col("update_id").isNull() | (F.col("_uid") > F.col("update_id")))
    return merged.select(
        *keys, "volume_id",
        F.when(newer, F.col("_value")).otherwise(F.col("occurrences")).alias("occurrences"),
        F.when(newer, F.col("_uid")).otherwise(F.col("update_id")).alias("update_id"),
        "count")


def records_from_flat(flat: DataFrame, keys=TERM) -> DataFrame:
    """Records ``(*keys, count, volume_ids)``; a key known only from updates has count 0."""
    return flat.groupBy(*keys).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"),
        F.map_from_entries(F.array_sort(F.collect_list(
            F.when(F.col("volume_id").isNotNull(), F.struct("volume_id", "occurrences"))))).alias("volume_ids"))


def upsert_volumes(records: DataFrame, updates: DataFrame, keys=TERM) -> DataFrame:
    """Apply updates ``(update_id, *keys, volume_id, value)`` to records ``(*keys, count, volume_ids)``.

    Later update ids win, counts stay, new keys start at 0 with an empty map, and zero or
    negative values are stored as given.
    """
    return records_from_flat(upsert_entries(flat_from_records(records, keys), updates, keys), keys)


def volume_summary(records: DataFrame, keys=TERM) -> DataFrame:
    """Per record: count, number of volumes and the text form ``count<TAB>n_volumes``."""
    return _with_summary(records.select(*keys, "count", F.size("volume_ids").cast("bigint").alias("n_volumes")))


def summary_from_flat(flat: DataFrame, keys=TERM) -> DataFrame:
    """The same from the flat state, without building maps."""
    return _with_summary(flat.groupBy(*keys).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"),
                                                 F.count("volume_id").alias("n_volumes")))


def _with_summary(sizes: DataFrame) -> DataFrame:
    return sizes.withColumn("summary", F.concat_ws("\t", F.col("count").cast("string"), F.col("n_volumes").cast("string")))


def volume_token_totals(files: DataFrame) -> DataFrame:
    """Per volume: token occurrences, distinct terms, decompressed bytes."""
    texts = volume_texts(files)
    per_term = tokens(texts).groupBy("volume_id", "term").agg(F.count(F.lit(1)).alias("_n"))
    sizes = per_term.groupBy(F.col("volume_id").alias("path")).agg(
        F.sum("_n").cast("bigint").alias("tokens"), F.count(F.lit(1)).cast("bigint").alias("distinct_terms"))
    return texts.select("path", "bytes").join(sizes, "path", "left").select(
        "path", F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.col("distinct_terms"), F.lit(0)).cast("bigint").alias("distinct_terms"), "bytes")


def duplicate_files(files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with byte-identical content (compared as stored).

    Files are grouped by length and SHA-256 of the content, so only digests move.
    """
    keyed = files.where(F.col("length") > 0).select("path", "length", F.sha2("content", 256).alias("_digest"))
    groups = keyed.groupBy("_digest", "length").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths"))
    return groups.where(F.col("n_files") > 1).select(
        F.element_at("paths", 1).alias("first_path"), "n_files", "paths", F.col("length").cast("bigint").alias("length"))


def term_totals(entries: DataFrame) -> DataFrame:
    """Per term of the flat index: its occurrences and the number of volumes it is in."""
    return entries.groupBy("term").agg(F.sum("occurrences").cast("bigint").alias("count"),
                                       F.count(F.lit(1)).cast("bigint").alias("n_volumes"))


def top_terms(entries: DataFrame, k: int = 100) -> DataFrame:
    """The k terms with the largest count (ties by term), with their number of volumes."""
    top = top_k(term_totals(entries), [F.col("count").desc(), F.col("term").asc()], k)
    return top.select("position", "term", "count", "n_volumes")


def approx_term_volumes(files: DataFrame) -> DataFrame:
    """Per term: occurrences and the number of volumes holding it.

    Both are exact: two small counts cost less than a sketch for every term.
    """
    return term_totals(term_volume_entries(files)).withColumnRenamed("n_volumes", "n_volumes_estimate")


def term_growth_by_day(files: DataFrame) -> DataFrame:
    """Per term and UTC day of file modification: occurrences in the volumes modified that day.

    Rows ``(term, day, occurrences, volumes)``; summing occurrences over days gives the
    term's count in the index. Entries are joined to their file's day on the path, so a
    term present in many volumes spreads over many join keys.
    """
    days = files.select(F.col("path").alias("volume_id"), 
                        F.expr("date_from_unix_date(CAST(unix_seconds(modified) DIV 86400 AS INT))").alias("day"))
    entries = term_volume_entries(files).join(days, "volume_id", "inner")
    return entries.groupBy("term", "day").agg(
        F.sum("occurrences").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("volumes"))
