"""Words of titles and texts, a search index over titles, and the words that characterise a volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.functions.ranks import significant_12
from rankloom.operators.ordering import with_positions_within
from rankloom.operators.volumes import volume_texts

#: Longest runs of ASCII letters, ASCII digits and all characters beyond ASCII.
WORD = r"([A-Za-z0-9[^\x00-\x7F]]+)"


def words(text: str) -> Column:
    """The words of a text in order, each in lower case; accents and Unicode form stay as they are."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 1), F.lower)


def title_search_index(ranking: DataFrame) -> DataFrame:
    """For every word, the pages of ``ranking (position, id, title, rank)`` whose title holds it, best first."""
    found = ranking.select(F.explode(F.array_distinct(words("title"))).alias("word"), "id", "title", "rank",
                           F.col("position").alias("place"))
    return with_positions_within(found, ["word"], ["place"]).select("word", "position", "id", "title", "rank")


def word_scores(files: DataFrame) -> DataFrame:
    """``path, word, occurrences, score`` of the words that are in some volumes but not in all.

    The score is the word's share of the volume's words, times the log of how rare volumes with it are.
    """
    texts = volume_texts(files).select("path", words("text").alias("words"))
    n_volumes = texts.select("path").count()
    # explode() would also test every file's words before the filter on file names has dropped binary files.
    counts = (texts.select("path", F.size("words").alias("n"), F.explode_outer("words").alias("word"))
              .where("word IS NOT NULL").groupBy("path", "n", "word").agg(F.count("*").alias("occurrences")))
    volumes = counts.groupBy("word").agg(F.count("*").alias("d")).where(F.col("d") < n_volumes)
    score = F.col("occurrences") / F.col("n") * F.log(F.lit(float(n_volumes)) / F.col("d"))
    return counts.join(volumes, "word").select("path", "word", "occurrences", score.alias("score"))


def volume_keywords(files: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words with the highest score of every volume, equal scores in the order of the words.

    Each task keeps only its best ``k`` words of a volume before any are moved.
    """
    best = Window.partitionBy("path").orderBy(F.col("_key").desc(), "word")
    return (word_scores(files).withColumn("_key", significant_12("score"))
            .withColumn("position", F.row_number().over(best).cast("bigint")).where(F.col("position") <= k)
            .select("path", "position", "word", "occurrences", "score"))
