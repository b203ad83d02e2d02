"""Reference SQL (DuckDB dialect) for the edge profiling runs in ``edge``.

Each constant states in plain SQL what one run returns, over views named
after the tables; tests compare the Spark results with them.  NULL is a
value in ``GROUP BY`` and ``SELECT DISTINCT``, as in the library.
"""

from __future__ import annotations

from tabledeps.plans.edge import IDENTITY, SIX

HIT_COLUMNS = [
    "hit_id", "ts", "ingest_ts", "bot_id", "bot_name", "operator", "user_agent", "client_ip", "asn",
    "country", "continent", "host", "path", "method", "status", "resp_bytes", "verdict", "score",
]

BOT_PAIR_COUNT_SQL = "SELECT count(*)::BIGINT AS n_classes FROM (SELECT DISTINCT bot_id, bot_name FROM bot_hits)"

GEO_CLASSES_SQL = "SELECT country, continent, count(*)::BIGINT AS n_rows FROM bot_hits GROUP BY country, continent"

CONTINENT_COUNTRY_SQL = "SELECT continent, country FROM bot_hits"

BOT_CLASS_SIZES_SQL = """
SELECT n AS class_size, count(*)::BIGINT AS n_classes
FROM (SELECT bot_id, count(*)::BIGINT AS n FROM bot_hits GROUP BY bot_id)
GROUP BY n
"""

TOP_BOTS_SQL = """
WITH c AS (SELECT bot_id, count(*)::BIGINT AS n_rows FROM bot_hits GROUP BY bot_id)
SELECT (row_number() OVER (ORDER BY n_rows DESC, bot_id ASC NULLS LAST))::INT AS rank,
       bot_id, n_rows, n_rows / (SELECT count(*) FROM bot_hits)::DOUBLE AS share
FROM c ORDER BY n_rows DESC, bot_id ASC NULLS LAST LIMIT 10
"""

IP_GEO_CHECK_SQL = """
SELECT l::BIGINT AS lhs_classes, j::BIGINT AS joint_classes, l = j AS holds
FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT client_ip FROM bot_hits)) AS l,
             (SELECT count(*) FROM (SELECT DISTINCT client_ip, asn, country, continent FROM bot_hits)) AS j)
"""

BOT_NAME_VIOLATIONS_SQL = """
SELECT bot_id, count(*)::BIGINT AS n_rhs_values, sum(n)::BIGINT AS n_rows
FROM (SELECT bot_id, bot_name, count(*) AS n FROM bot_hits GROUP BY bot_id, bot_name)
GROUP BY bot_id HAVING count(*) > 1
"""

IP_ASN_VIOLATION_ROWS_SQL = """
SELECT hit_id, client_ip, asn, ts FROM bot_hits
WHERE client_ip IN (
  SELECT client_ip FROM (SELECT DISTINCT client_ip, asn FROM bot_hits) GROUP BY client_ip HAVING count(*) > 1)
"""

AGENT_VIOLATIONS_TOP20_SQL = """
WITH v AS (
  SELECT bot_id, count(*)::BIGINT AS n_agents, sum(n)::BIGINT AS n_rows
  FROM (SELECT bot_id, user_agent, count(*) AS n FROM bot_hits WHERE bot_id IS NOT NULL GROUP BY bot_id, user_agent)
  GROUP BY bot_id HAVING count(*) >= 2)
SELECT (row_number() OVER (ORDER BY n_agents DESC, n_rows DESC, bot_id))::INT AS rank, bot_id, n_agents, n_rows
FROM v ORDER BY n_agents DESC, n_rows DESC, bot_id LIMIT 20
"""

ASN_COUNTRY_BY_DAY_SQL = """
SELECT d AS shard, count(*)::BIGINT AS lhs_classes, sum(k)::BIGINT AS joint_classes, count(*) = sum(k) AS holds
FROM (SELECT d, asn, count(*) AS k FROM (SELECT DISTINCT CAST(ts AS DATE) AS d, asn, country FROM bot_hits) GROUP BY d, asn)
GROUP BY d
"""

HIT_ID_KEY_CHECK_SQL = """
WITH r AS (SELECT hit_id, count(*) AS c FROM bot_hits GROUP BY ALL),
     k AS (SELECT hit_id, sum(c) AS n, count(*) AS d FROM r GROUP BY hit_id)
SELECT sum(n)::BIGINT AS n_rows, sum(d)::BIGINT AS n_distinct_rows, count(*)::BIGINT AS n_keys,
       sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)::BIGINT AS n_repeated_keys,
       sum(CASE WHEN d > 1 THEN 1 ELSE 0 END)::BIGINT AS n_conflicting_keys,
       sum(CASE WHEN d > 1 THEN 1 ELSE 0 END) = 0 AS is_key
FROM k
""".replace(
    "SELECT hit_id, count(*) AS c FROM bot_hits GROUP BY ALL",
    "SELECT " + ", ".join(HIT_COLUMNS) + ", count(*) AS c FROM bot_hits GROUP BY " + ", ".join(HIT_COLUMNS),
)

LOG_FIELD_COUNTS_SQL = """
SELECT len(string_split(line, ','))::INT AS n_fields, count(*)::BIGINT AS n_rows FROM crawl_lines GROUP BY 1
"""

LOG_FIELD_COUNTS_BY_FILE_SQL = """
SELECT src_file, len(string_split(line, ','))::INT AS n_fields, count(*)::BIGINT AS n_rows,
       min(line_no)::INT AS first_line_no
FROM crawl_lines GROUP BY 1, 2
"""

LOG_DUPLICATE_LINES_SQL = """
SELECT line, count(*)::BIGINT AS n_copies, min(line_id) AS first_line_id, count(DISTINCT src_file)::BIGINT AS n_files
FROM crawl_lines GROUP BY line HAVING count(*) >= 2
"""

LOG_FILE_AUDIT_SQL = """
WITH h AS (SELECT string_agg(name, ',' ORDER BY col_pos) AS header FROM feed_columns WHERE feed = 'botlog_v2'),
     t AS (SELECT src_file, line_no, line,
                  CASE WHEN suffix(line, chr(13)) THEN line[1:len(line) - 1] ELSE line END AS t FROM crawl_lines)
SELECT src_file, count(*)::BIGINT AS n_lines,
       coalesce(bool_or(line_no = 1 AND t = h.header), false) AS header_first,
       sum(CASE WHEN t = h.header THEN 1 ELSE 0 END)::BIGINT AS n_header,
       sum(CASE WHEN suffix(line, chr(13)) THEN 1 ELSE 0 END)::BIGINT AS n_cr,
       sum(CASE WHEN t = '' THEN 1 ELSE 0 END)::BIGINT AS n_blank,
       sum(CASE WHEN t <> h.header AND len(string_split(t, ',')) <> 15 THEN 1 ELSE 0 END)::BIGINT AS n_bad_width
FROM t, h GROUP BY src_file
"""


def _card_cte(cols: list[str], table: str) -> str:
    """``card(m, k)``: distinct tuples per column subset, bit i for column i."""
    n = len(cols)
    rev = ", ".join(reversed(cols))
    return (
        f"card AS (SELECT m, count(*) AS k FROM (SELECT {(1 << n) - 1} - grouping({rev}) AS m "
        f"FROM {table} GROUP BY CUBE ({rev})) WHERE m > 0 GROUP BY m)"
    )


def _names(mask: str, cols: list[str]) -> str:
    items = ", ".join(f"CASE WHEN ({mask} >> {i}) & 1 = 1 THEN '{c}' END" for i, c in enumerate(cols))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _candidate_sql(cols: list[str], table: str, valid: bool) -> str:
    n = len(cols)
    names = "[" + ", ".join(f"'{c}'" for c in cols) + "]"
    op = "=" if valid else "<>"
    return f"""
WITH {_card_cte(cols, table)}
SELECT {_names('x.m', cols)} AS lhs, {names}[a.i + 1] AS rhs
FROM card x, range({n}) a(i), card y
WHERE (x.m & (1 << a.i)) = 0 AND y.m = (x.m | (1 << a.i)) AND x.k {op} y.k
"""


IDENTITY_VALID_SQL = _candidate_sql(IDENTITY, "bot_hits", valid=True)

IDENTITY_REFUTED_SQL = _candidate_sql(IDENTITY, "bot_hits", valid=False)

SIX_COLUMN_CARDINALITIES_SQL = f"""
WITH {_card_cte(SIX, "bot_hits")}
SELECT {_names('m', SIX)} AS attrs, k::BIGINT AS n_classes FROM card
"""


def _column_cards(cols: list[str], table: str) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, {i + 1} AS col_pos, (SELECT count(*) FROM (SELECT DISTINCT {c} FROM {table})) AS d, "
        f"sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS z, count(*) AS n FROM {table}"
        for i, c in enumerate(cols)
    ]
    return " UNION ALL ".join(parts)


HIT_COLUMN_PROFILE_SQL = f"""
SELECT column_name, col_pos::INT AS col_pos, n::BIGINT AS n_rows, z::BIGINT AS n_null, d::BIGINT AS n_distinct,
       d = n AS is_unique
FROM ({_column_cards(HIT_COLUMNS, "bot_hits")})
"""


def _pair_cards(lhs: str, others: list[str], table: str) -> str:
    parts = [
        f"SELECT '{c}' AS rhs, (SELECT count(*) FROM (SELECT DISTINCT {lhs} FROM {table})) = "
        f"(SELECT count(*) FROM (SELECT DISTINCT {lhs}, {c} FROM {table})) AS holds"
        for c in others
    ]
    return " UNION ALL ".join(parts)


IP_DEPENDENTS_SQL = _pair_cards("client_ip", [c for c in HIT_COLUMNS if c != "client_ip"], "bot_hits")

SINGLE_COLUMN_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS lhs, rhs, holds FROM ({_pair_cards(a, [c for c in HIT_COLUMNS if c != a], 'bot_hits')})"
    for a in HIT_COLUMNS
)

DIRECTORY_CONFLICTS_SQL = """
WITH hits AS (SELECT bot_id, bot_name, operator FROM bot_hits WHERE bot_id IS NOT NULL),
     both_ AS (SELECT bot_id, bot_name, operator FROM crawlers UNION ALL SELECT * FROM hits),
     names AS (SELECT bot_id, count(*) AS n_names FROM (SELECT DISTINCT bot_id, bot_name FROM both_) GROUP BY bot_id),
     ops AS (SELECT bot_id, count(*) AS n_operators FROM (SELECT DISTINCT bot_id, operator FROM both_) GROUP BY bot_id),
     per AS (SELECT h.bot_id, count(*) AS n_hits,
                    sum(CASE WHEN c.bot_id IS NULL THEN NULL
                             WHEN h.bot_name IS NOT DISTINCT FROM c.bot_name
                              AND h.operator IS NOT DISTINCT FROM c.operator THEN 0 ELSE 1 END) AS n_hits_off
             FROM hits h LEFT JOIN crawlers c ON h.bot_id = c.bot_id GROUP BY h.bot_id)
SELECT names.bot_id, n_names::BIGINT AS n_names, n_operators::BIGINT AS n_operators,
       coalesce(n_hits, 0)::BIGINT AS n_hits,
       (CASE WHEN n_hits IS NULL THEN 0 ELSE n_hits_off END)::BIGINT AS n_hits_off
FROM names JOIN ops USING (bot_id) LEFT JOIN per USING (bot_id)
WHERE n_names > 1 OR n_operators > 1
"""
