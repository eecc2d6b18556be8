"""Expected-result SQL (DuckDB dialect) for the rank vectors and rankings.

The 25 rounds are written out one materialised CTE per round, each round reading
only the previous one, exactly as the round rule states.
"""

from rankloom.plans.graph_reports_sql import LINKS

ROUNDS = 25
DAMPING = "0.85::DOUBLE"

_PREP = LINKS + """
, deg AS MATERIALIZED (SELECT id, len(outlinks) AS d FROM links)
, ids AS MATERIALIZED (SELECT id FROM links UNION SELECT dst FROM entries)
, n AS (SELECT count(*)::DOUBLE AS n FROM links)
, r0 AS MATERIALIZED (SELECT id, 1 / (SELECT n FROM n) AS rank FROM links)
"""


def _ideal_round(i: int) -> str:
    return (f", r{i + 1} AS MATERIALIZED (SELECT dst AS id, sum(rank / d) AS rank "
            f"FROM r{i} JOIN deg USING (id) JOIN entries ON src = id WHERE d > 0 GROUP BY dst)\n")


def _taxed_round(i: int) -> str:
    return (f", r{i + 1} AS MATERIALIZED (SELECT ids.id, {DAMPING} * coalesce(s.s, 0) + (1 - {DAMPING}) / (SELECT n FROM n)"
            f" + {DAMPING} * ((SELECT coalesce(sum(rank), 0) FROM r{i} JOIN deg USING (id) WHERE d = 0) / (SELECT n FROM n))"
            f" AS rank FROM ids LEFT JOIN (SELECT dst AS id, sum(rank / d) AS s FROM r{i} JOIN deg USING (id)"
            f" JOIN entries ON src = id WHERE d > 0 GROUP BY dst) s USING (id))\n")


IDEAL_VECTOR = _PREP + "".join(_ideal_round(i) for i in range(ROUNDS))
TAXED_VECTOR = _PREP + "".join(_taxed_round(i) for i in range(ROUNDS))

_RANKED = f"""
SELECT CAST(row_number() OVER (ORDER BY printf('%.11e', rank)::DOUBLE DESC, id) AS BIGINT) AS position,
       id, title, rank
FROM r{ROUNDS} JOIN titles USING (id)
"""

PAGERANK_IDEAL_SQL = IDEAL_VECTOR + f"SELECT id, rank FROM r{ROUNDS}"
PAGERANK_TAXED_SQL = TAXED_VECTOR + f"SELECT id, rank FROM r{ROUNDS}"
IDEAL_RANKING_SQL = IDEAL_VECTOR + _RANKED
TAXED_RANKING_SQL = TAXED_VECTOR + _RANKED
TOP_TAXED_PAGES_SQL = TAXED_VECTOR + f"SELECT * FROM ({_RANKED}) WHERE position <= 100"
