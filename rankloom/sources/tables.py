"""Parquet tables of a data folder, read with fixed names; Catalyst prunes columns and pushes filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators.graph import parse_links, titles_from_lines


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The links file as a table ``(line_no, line)``."""
    return table(spark, folder, "link_lines")


def title_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The titles file as a table ``(line_no, title)``."""
    return table(spark, folder, "title_lines")


def links(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """Parsed adjacency ``(line_no, id, outlinks)``; a bad line fails the job, quoting it."""
    return parse_links(link_lines(spark, folder), check=check)


def titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles ``(id, title)``: the id of a title is its line number."""
    return titles_from_lines(title_lines(spark, folder))


def page_crawls(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "page_crawls")


def volume_files(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "volume_files")


def volume_updates(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "volume_updates")
