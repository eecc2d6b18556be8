"""Text and whole-file sources and sinks.

* ``read_numbered_lines``: lines of text files with their 1-based position across the
  files taken in name order. Spark does not schedule splits in file order, so each
  line carries its file, its split's start offset and a monotonically increasing id;
  per-split counts (one row per split) give every split its offset.
* ``read_adjacency`` / ``read_titles`` / ``load_graph``: the two input files of the
  ranking job.
* ``read_whole_files``: one row per file with its raw bytes, never split or decompressed.
* ``write_ranking`` / ``read_ranking``: ``title<TAB>rank`` lines, best first, in one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.links import parsed_link_line
from rankloom.functions.ranks import java_double_text
from rankloom.operators.graph import LinkGraph, parse_links
from rankloom.operators.ordering import number_in_file_order
from rankloom.session import cut_lineage


def _marked_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("text"),
        # The path comes URL-encoded, but with plain plus signs; files are ordered by their real names.
        F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B")).alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str], name: str = "line_no") -> DataFrame:
    """``(name, text)``: every line with its 1-based position over all files in path order."""
    marked = cut_lineage(_marked_lines(spark, path))
    return number_in_file_order(marked, ["text"], name).select(name, "text")


def read_titles(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Titles ``(id, title)``: a title's id is its line number; blank and equal lines are kept."""
    return read_numbered_lines(spark, path, "id").select("id", F.col("text").alias("title"))


class BadLinkLine(ValueError):
    """A links-file line outside the accepted form."""


def first_bad_link_line(spark: SparkSession, path: str | list[str]) -> str | None:
    """The first line, in file order, that the links parser rejects (``None`` if all parse)."""
    marked = _marked_lines(spark, path)
    bad = marked.where(~parsed_link_line("text")["ok"])
    row = bad.agg(F.min(F.struct("_file", "_start", "_seq", "text")).alias("first")).first()
    return None if row["first"] is None else row["first"]["text"]


def read_adjacency(spark: SparkSession, path: str | list[str], check_first: bool = False) -> DataFrame:
    """Adjacency ``(id, outlinks)`` from links text; a bad line fails the job, quoting it.

    With ``check_first`` the text is scanned once up front and the error quotes the
    first bad line in file order.
    """
    if check_first:
        line = first_bad_link_line(spark, path)
        if line is not None:
            raise BadLinkLine(f"bad link line: {line!r}")
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    return parse_links(lines, keep=())


def load_graph(spark: SparkSession, links_path: str | list[str], titles_path: str | list[str]) -> LinkGraph:
    """Both input files over one id space, not cross-checked."""
    return LinkGraph(read_adjacency(spark, links_path), read_titles(spark, titles_path))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, length, content)``: one row per non-empty, non-hidden file under ``path``, recursively.

    Files are hidden if their own name or that of a folder below ``path`` starts with ``_`` or ``.``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "content"))
    name = F.element_at(F.split("path", "/"), -1)
    return files.where((F.col("length") > 0) & ~name.rlike(r"^[_.]"))


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``title<TAB>rank`` text, rank printed as Java prints a double; tabs in titles are kept."""
    return ranking.select(F.concat(F.col("title"), F.lit("\t"), java_double_text("rank")).alias("value"))


def write_ranking(ranking: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``(position, title, rank)`` best first as ``title<TAB>rank`` text; an existing folder is an error.

    With ``single_file`` one task sorts (on disk where needed) and writes one part file.
    Otherwise the rows are sorted by a distributed range sort, each sorted partition is its own part file, and the files in name order
    hold the ranking in order (for rankings too large for one writer).
    """
    ordered = (ranking.repartition(1).sortWithinPartitions("position") if single_file
               else ranking.orderBy("position"))
    ranking_lines(ordered).write.mode("errorifexists").text(path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read ranking text back in file order: ``(position, title, rank)``; the rank follows the last tab."""
    lines = read_numbered_lines(spark, path, "position")
    return lines.select(
        "position",
        F.regexp_extract("text", r"(?s)^(.*)\t[^\t]*\z", 1).alias("title"),
        F.regexp_extract("text", r"\t([^\t]*)\z", 1).cast("double").alias("rank"),
    )


def store_graph(graph: LinkGraph, out: str) -> LinkGraph:
    """Write the parsed links table and the numbered titles table under ``out``; return them read back."""
    spark = graph.links.sparkSession
    base = out.rstrip("/")
    graph.links.select("id", "outlinks").write.mode("errorifexists").parquet(f"{base}/links")
    graph.titles.select("id", "title").write.mode("errorifexists").parquet(f"{base}/titles")
    return LinkGraph(spark.read.parquet(f"{base}/links"), spark.read.parquet(f"{base}/titles"))
