"""The ranking job: a links file and a titles file in, an ideal and a taxed ranking out.

    python -m rankloom.plans.rank_report LINKS TITLES IDEAL_OUT TAXED_OUT

1. Load both files; the first bad links line (in file order) fails the job, quoted.
2. Prepare the graph once (a page id declared twice fails the job, named).
3. Run 25 rounds of the ideal and the taxed model (damping 0.85) in one loop.
4. Label the ideal ranks with titles, order them best first and write ``IDEAL_OUT`` as
   one ``title<TAB>rank`` file; then the taxed ranks into ``TAXED_OUT``. The ideal
   output stays in place if the taxed one fails.

An existing output folder is an error; ranks are printed as Java prints a double.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators import pagerank as P
from rankloom.operators.ranking import attach_titles, order_by_rank
from rankloom.sources.text import read_adjacency, read_titles, write_ranking

USAGE = "Usage: rank_report <links-file> <titles-file> <ideal-out> <taxed-out>"


def rank_report(spark: SparkSession, links_path: str, titles_path: str, ideal_out: str, taxed_out: str,
                iterations: int = P.DEFAULT_ITERATIONS, damping: float = P.DEFAULT_DAMPING) -> DataFrame:
    """Run the whole job and return both rankings as ``(mode, position, id, title, rank)``."""
    links = read_adjacency(spark, links_path, check_first=True)
    titles = read_titles(spark, titles_path)
    taxed_mode = P.Mode("taxed", damping)
    ranks = P.run_modes(links, [P.IDEAL, taxed_mode], iterations)
    ideal = order_by_rank(attach_titles(P.mode_ranks(ranks, P.IDEAL), titles))
    write_ranking(ideal, ideal_out)
    taxed = order_by_rank(attach_titles(P.mode_ranks(ranks, taxed_mode), titles))
    write_ranking(taxed, taxed_out)
    return (ideal.select(F.lit("ideal").alias("mode"), "position", "id", "title", "rank")
            .unionByName(taxed.select(F.lit("taxed").alias("mode"), "position", "id", "title", "rank")))


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) < 4:
        print(USAGE, file=sys.stderr)
        return 1
    spark = SparkSession.builder.appName("rank_report").getOrCreate()
    rank_report(spark, *args[:4])
    return 0


if __name__ == "__main__":
    sys.exit(main())
