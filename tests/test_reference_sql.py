"""Edge profiling runs against their reference SQL, evaluated by DuckDB."""

import datetime
import math
import os
from collections import Counter

import duckdb
import pytest

from tabledeps.plans import edge, edge_sql

PAIRS = [
    (edge.bot_pair_count, edge_sql.BOT_PAIR_COUNT_SQL),
    (edge.geo_classes, edge_sql.GEO_CLASSES_SQL),
    (edge.continent_country, edge_sql.CONTINENT_COUNTRY_SQL),
    (edge.bot_class_sizes, edge_sql.BOT_CLASS_SIZES_SQL),
    (edge.top_bots, edge_sql.TOP_BOTS_SQL),
    (edge.ip_geo_check, edge_sql.IP_GEO_CHECK_SQL),
    (edge.bot_name_violations, edge_sql.BOT_NAME_VIOLATIONS_SQL),
    (edge.ip_asn_violation_rows, edge_sql.IP_ASN_VIOLATION_ROWS_SQL),
    (edge.agent_violations_top20, edge_sql.AGENT_VIOLATIONS_TOP20_SQL),
    (edge.asn_country_by_day, edge_sql.ASN_COUNTRY_BY_DAY_SQL),
    (edge.hit_id_key_check, edge_sql.HIT_ID_KEY_CHECK_SQL),
    (edge.log_field_counts, edge_sql.LOG_FIELD_COUNTS_SQL),
    (edge.log_field_counts_by_file, edge_sql.LOG_FIELD_COUNTS_BY_FILE_SQL),
    (edge.log_duplicate_lines, edge_sql.LOG_DUPLICATE_LINES_SQL),
    (edge.log_file_audit, edge_sql.LOG_FILE_AUDIT_SQL),
    (edge.identity_valid, edge_sql.IDENTITY_VALID_SQL),
    (edge.identity_refuted, edge_sql.IDENTITY_REFUTED_SQL),
    (edge.six_column_cardinalities, edge_sql.SIX_COLUMN_CARDINALITIES_SQL),
    (edge.hit_column_profile, edge_sql.HIT_COLUMN_PROFILE_SQL),
    (edge.ip_dependents, edge_sql.IP_DEPENDENTS_SQL),
    (edge.single_column_checks, edge_sql.SINGLE_COLUMN_CHECKS_SQL),
    (edge.directory_conflicts, edge_sql.DIRECTORY_CONFLICTS_SQL),
]

TABLES = ["bot_hits", "crawl_lines", "crawlers", "asn_ranges", "feed_columns", "dep_claims"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_reference_sql(spark, data_dir, query, sql):
    for folder in _folders(data_dir):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        rel = con.execute(sql)
        names = [d[0] for d in rel.description]
        expected = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
        df = query(spark, folder)
        assert df.columns == names, folder
        got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
        assert got == expected, folder
