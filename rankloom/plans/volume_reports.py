"""Volume-index jobs over a data folder holding ``volume_files`` and ``volume_updates``.

``volume_files`` rows have the shape of a whole-file read (path, length, content), so
the same operators serve a folder read with ``read_whole_files`` and the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import volumes as V
from rankloom.operators.words import volume_keywords as keywords
from rankloom.session import cut_lineage, scratch_path
from rankloom.sources import tables as T
from rankloom.sources.versioned import VersionedTable


def volume_index(spark: SparkSession, folder: str) -> DataFrame:
    return V.volume_index(T.volume_files(spark, folder))


def term_volume_entries(spark: SparkSession, folder: str) -> DataFrame:
    return V.term_volume_entries(T.volume_files(spark, folder))


def top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return V.top_terms(V.term_volume_entries(T.volume_files(spark, folder)), k)


def volume_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    return V.volume_token_totals(T.volume_files(spark, folder))


def approx_term_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return V.approx_term_volumes(T.volume_files(spark, folder))


def duplicate_volume_files(spark: SparkSession, folder: str) -> DataFrame:
    return V.duplicate_files(T.volume_files(spark, folder))


def volume_files_skipped(spark: SparkSession, folder: str) -> DataFrame:
    return V.skip_reason(T.volume_files(spark, folder))


def stored_records(spark: SparkSession, folder: str, root: str | None = None) -> VersionedTable:
    """Write the volume index, in flat form, as the first version of a stored records table."""
    table = VersionedTable(spark, root or scratch_path(spark, "volume-records"))
    table.commit(V.flat_from_entries(V.term_volume_entries(T.volume_files(spark, folder))), "index")
    return table


def corrected_entries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the whole correction feed into the stored records table; return its new flat form.

    A one-shot merge writes the next version directly; streams use
    :class:`~rankloom.operators.volume_store.VolumeStore`, which appends per-batch deltas.
    """
    table = stored_records(spark, folder, root)
    return table.commit(V.upsert_entries(table.current(), T.volume_updates(spark, folder)), "updates")


def apply_volume_updates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored records after the correction feed."""
    return V.records_from_flat(corrected_entries(spark, folder, root))


def volume_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Summaries of the corrected records; also written as ``term<TAB>count<TAB>n_volumes`` lines."""
    summary = cut_lineage(V.summary_from_flat(corrected_entries(spark, folder)))
    out = out or scratch_path(spark, "volume-summary")
    summary.selectExpr("concat(term, '\t', summary) AS value").write.mode("errorifexists").text(out)
    return summary


def term_volume_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records built by the generic per-key counter from raw token rows (no pre-aggregated entries)."""
    occurrences = V.tokens(V.volume_texts(T.volume_files(spark, folder)))
    return V.volume_counts(occurrences, ["term"], "volume_id")


def upserted_volume_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The correction feed applied to those records with the map-form upsert."""
    return V.upsert_volumes(term_volume_counts(spark, folder), T.volume_updates(spark, folder))


def volume_term_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per term and day of file modification, the occurrences added by the volumes of that day."""
    return V.term_growth_by_day(T.volume_files(spark, folder))


def volume_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that characterise each volume best: frequent in it, rare in others."""
    return keywords(T.volume_files(spark, folder))
