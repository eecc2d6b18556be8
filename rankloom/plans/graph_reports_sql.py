"""Expected-result SQL (DuckDB dialect) for the graph reports, over views named after the tables.

Each constant states, independently of the Spark plans, what one report returns; the
tests run both and compare. ``LINKS`` parses the links file the same lenient way.
"""

LINKS = """
WITH _split AS (
  SELECT line_no, string_split(line, ':') AS parts FROM link_lines
), links AS (
  SELECT line_no,
         CAST(regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g') AS BIGINT) AS id,
         list_transform(regexp_extract_all(coalesce(parts[2], ''), '\\S+'), lambda t: CAST(t AS BIGINT)) AS outlinks
  FROM _split
), titles AS (
  SELECT line_no AS id, title FROM title_lines
), entries AS (
  SELECT id AS src, unnest(outlinks) AS dst FROM links
)
"""

READ_ADJACENCY_SQL = LINKS + "SELECT line_no, id, outlinks FROM links"

EDGE_LIST_SQL = LINKS + """
SELECT id AS src, CAST(generate_subscripts(outlinks, 1) AS BIGINT) AS pos, unnest(outlinks) AS dst FROM links
"""

PAGE_COUNT_SQL = LINKS + "SELECT count(*) AS n FROM links"

UNIFORM_RANKS_SQL = LINKS + "SELECT id, 1.0::DOUBLE / (SELECT count(*) FROM links) AS rank FROM links"

OUT_DEGREES_SQL = LINKS + """
SELECT id, CAST(len(outlinks) AS BIGINT) AS out_degree, len(outlinks) = 0 AS is_dead_end FROM links
"""

RANK_CONTRIBUTIONS_SQL = LINKS + """
SELECT id AS src, unnest(outlinks) AS dst, (1.0::DOUBLE / (SELECT count(*) FROM links)) / len(outlinks) AS share
FROM links WHERE len(outlinks) > 0
"""

INBOUND_RANK_SQL = LINKS + """
, shares AS (
  SELECT unnest(outlinks) AS dst, (1.0::DOUBLE / (SELECT count(*) FROM links)) / len(outlinks) AS share
  FROM links WHERE len(outlinks) > 0)
SELECT dst AS id, sum(share) AS rank FROM shares GROUP BY dst
"""

DEAD_END_MASS_SQL = LINKS + """
SELECT coalesce(count(*) FILTER (WHERE len(outlinks) = 0) / count(*)::DOUBLE, 0.0) AS mass FROM links
"""

UNLINKED_PAGES_SQL = LINKS + "SELECT id FROM links WHERE id NOT IN (SELECT dst FROM entries)"

TAXED_STEP_SQL = LINKS + """
, n AS (SELECT count(*)::DOUBLE AS n FROM links)
, shares AS (
  SELECT unnest(outlinks) AS dst, (1.0 / (SELECT n FROM n)) / len(outlinks) AS share FROM links WHERE len(outlinks) > 0)
, s AS (SELECT dst AS id, sum(share) AS s FROM shares GROUP BY dst)
, ids AS (SELECT id FROM links UNION SELECT dst FROM entries)
, d AS (SELECT count(*) FILTER (WHERE len(outlinks) = 0) / (SELECT n FROM n) AS mass FROM links)
SELECT ids.id, 0.85::DOUBLE * coalesce(s.s, 0) + (1 - 0.85::DOUBLE) / (SELECT n FROM n)
       + 0.85::DOUBLE * ((SELECT mass FROM d) / (SELECT n FROM n)) AS rank
FROM ids LEFT JOIN s USING (id)
"""

IN_DEGREES_SQL = LINKS + """
SELECT dst AS id, count(*) AS in_links, count(DISTINCT src) AS sources,
       dst IN (SELECT id FROM links) AS is_declared
FROM entries GROUP BY dst
"""

INBOUND_LINKS_SQL = LINKS + "SELECT dst AS id, list_sort(list(src)) AS sources FROM entries GROUP BY dst"

MOST_LINKED_PAGES_SQL = LINKS + """
, deg AS (SELECT dst AS id, count(*) AS in_links, count(DISTINCT src) AS sources FROM entries GROUP BY dst)
, top AS (SELECT row_number() OVER (ORDER BY in_links DESC, id) AS position, * FROM deg ORDER BY in_links DESC, id LIMIT 100)
SELECT CAST(position AS BIGINT) AS position, top.id, titles.title, in_links, sources
FROM top LEFT JOIN titles USING (id)
"""

HUB_PAGES_SQL = LINKS + """
, top AS (
  SELECT row_number() OVER (ORDER BY len(outlinks) DESC, id) AS position, id, len(outlinks) AS out_degree,
         len(list_distinct(outlinks)) AS distinct_targets
  FROM links ORDER BY len(outlinks) DESC, id LIMIT 100)
SELECT CAST(position AS BIGINT) AS position, top.id, titles.title, CAST(out_degree AS BIGINT) AS out_degree,
       CAST(distinct_targets AS BIGINT) AS distinct_targets
FROM top LEFT JOIN titles USING (id)
"""

UNDECLARED_TARGETS_SQL = LINKS + """
SELECT dst AS id, count(*) AS in_links, dst IN (SELECT id FROM titles) AS has_title
FROM entries WHERE dst NOT IN (SELECT id FROM links) GROUP BY dst
"""

SELF_AND_REPEATED_LINKS_SQL = LINKS + """
SELECT src, dst, count(*) AS occurrences, src = dst AS is_self
FROM entries GROUP BY src, dst HAVING count(*) > 1 OR src = dst
"""

UNTITLED_PAGES_SQL = LINKS + """
SELECT id, CAST(len(outlinks) AS BIGINT) AS out_degree FROM links WHERE id NOT IN (SELECT id FROM titles)
"""

DEAD_END_PAGES_SQL = LINKS + """
SELECT links.id, links.line_no, titles.title FROM links LEFT JOIN titles USING (id) WHERE len(outlinks) = 0
"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS n_lines, list_sort(list(line_no)) AS ids FROM title_lines GROUP BY title HAVING count(*) > 1
"""

DUPLICATE_DECLARATIONS_SQL = LINKS + """
SELECT id, count(*) AS n_lines, list_sort(list(line_no)) AS line_nos FROM links GROUP BY id HAVING count(*) > 1
"""

GRAPH_PROFILE_SQL = LINKS + """
, pairs AS (SELECT src, dst, count(*) AS m FROM entries GROUP BY src, dst)
SELECT
  (SELECT count(*) FROM links) AS pages,
  (SELECT count(*) FROM entries) AS links,
  (SELECT count(*) FROM links WHERE len(outlinks) = 0) AS dead_ends,
  (SELECT count(DISTINCT dst) FROM entries WHERE dst NOT IN (SELECT id FROM links)) AS undeclared_targets,
  (SELECT count(*) FROM links WHERE id NOT IN (SELECT dst FROM entries)) AS unlinked_pages,
  (SELECT CAST(coalesce(sum(m), 0) AS BIGINT) FROM pairs WHERE src = dst) AS self_links,
  (SELECT CAST(coalesce(sum(m - 1), 0) AS BIGINT) FROM pairs) AS repeated_links,
  (SELECT count(*) FROM title_lines) AS titles,
  (SELECT count(*) FROM links WHERE id NOT IN (SELECT id FROM titles)) AS untitled_pages
"""

TITLE_LINE_ISSUES_SQL = """
WITH rep AS (SELECT title FROM title_lines GROUP BY title HAVING count(*) > 1),
flags AS (
  SELECT line_no, title,
         regexp_full_match(title, '[ \t]*') AS blank,
         title IN (SELECT title FROM rep) AS dup,
         contains(title, chr(9)) AS tab,
         regexp_matches(title, '^[ \t]|[ \t]$') AS edge
  FROM title_lines)
SELECT line_no, title,
       list_filter(['blank', 'repeated', 'tab', 'untrimmed'],
                   lambda x: (x = 'blank' AND blank) OR (x = 'repeated' AND NOT blank AND dup)
                             OR (x = 'tab' AND tab) OR (x = 'untrimmed' AND NOT blank AND edge)) AS issues
FROM flags
WHERE blank OR dup OR tab OR edge
"""

READ_TITLES_SQL = "SELECT line_no AS id, title FROM title_lines"
