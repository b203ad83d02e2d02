"""Profiling queries over crawler traffic seen at a web edge.

Each function takes a SparkSession and a folder holding the tables
(``bot_hits``, ``crawl_lines``, ``crawlers``, ``asn_ranges``,
``feed_columns``, ``dep_claims``, one Parquet table each) and returns the
answer as a DataFrame.  They are the library's standard profiling runs
over these tables and double as end-to-end examples of its operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledeps.functions.masks import names_of
from tabledeps.functions.names import resolve_claims
from tabledeps.functions.text import normal_name
from tabledeps.operators import discover, fdsets, lattice, profile, validate
from tabledeps.operators.asof import asof_join
from tabledeps.operators.inclusion import inclusion_dependencies
from tabledeps.operators.search import run_search
from tabledeps.plans import claims as claim_checks
from tabledeps.plans import jobs
from tabledeps.plans.repair import repair_table
from tabledeps.sources import delimited, feed, report
from tabledeps.streaming import batches, profiles

# The columns that identify who sent a hit and from where.
IDENTITY = ["bot_id", "bot_name", "operator", "client_ip", "asn", "country", "continent"]

# Split point of the four-week span into its two halves.
MIDPOINT = "2026-03-15 00:00:00"

FEED = "botlog_v2"
FEED_WIDTH = 15


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def hits(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "bot_hits")


def _feed_fields(spark: SparkSession, tables: str) -> list[feed.Field]:
    return feed.layout(table(spark, tables, "feed_columns"), FEED)


def _hit_claims(spark: SparkSession, tables: str) -> DataFrame:
    return resolve_claims(table(spark, tables, "dep_claims"), hits(spark, tables).columns, target="bot_hits")


def _halves(df: DataFrame) -> DataFrame:
    half = F.when(F.col("ts") < F.lit(MIDPOINT).cast("timestamp_ntz"), F.lit("first")).otherwise(F.lit("second"))
    return df.select("*", half.alias("_half"))


# Discovery


def minimal_fds(spark: SparkSession, tables: str) -> DataFrame:
    """All minimal FDs of bot_hits over its 18 columns."""
    return discover.fd_discover(hits(spark, tables))


def minimal_fds_small_lhs(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal FDs of bot_hits with at most two left-side columns."""
    return discover.fd_discover(hits(spark, tables), max_lhs=2)


def verdict_determinants(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal column sets of bot_hits that determine the verdict."""
    return discover.fd_determinants(hits(spark, tables), "verdict")


def identity_refuted(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates among the identity columns that some pair of rows breaks."""
    return discover.fd_refuted(hits(spark, tables), IDENTITY)


def identity_valid(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid FD among the identity columns, minimal or not."""
    return discover.fd_all(hits(spark, tables), IDENTITY)


def identity_refuted_by_half(spark: SparkSession, tables: str) -> DataFrame:
    """Refutations found within each half of the span, united."""
    df = _halves(hits(spark, tables))
    res = run_search(df, IDENTITY, slice_cols=["_half"])
    parts = [discover.fd_refuted_from(res, spark, key) for key in res.lattices]
    return fdsets.fd_merge_refutations(*parts)


def identity_negative_border(spark: SparkSession, tables: str) -> DataFrame:
    """Per identity column, the largest column sets that still fail to determine it."""
    return discover.maximal_non_fds(hits(spark, tables), IDENTITY)


def identity_agree_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct agree sets of pairs of hits that differ on the identity columns."""
    return lattice.agree_sets(hits(spark, tables), IDENTITY)


def hit_candidate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal column sets identifying a hit once exact replays are collapsed."""
    return discover.candidate_keys(hits(spark, tables))


def lookup_minimal_fds(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal FDs of the address-block lookup."""
    return discover.fd_discover(table(spark, tables, "asn_ranges"))


def lookup_candidate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal column sets identifying an address-block assignment, repeated rows collapsed."""
    return discover.candidate_keys(table(spark, tables, "asn_ranges"))


def directory_candidate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal column sets identifying a bot in the directory, list column included."""
    return discover.candidate_keys(table(spark, tables, "crawlers"))


def directory_minimal_fds(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal FDs of the bot directory, list column included."""
    return discover.fd_discover(table(spark, tables, "crawlers"))


def identity_fds_by_half(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal identity FDs that hold minimally in only one half of the span."""
    df = _halves(hits(spark, tables))
    res = run_search(df, IDENTITY, slice_cols=["_half"])
    found = {key[0]: set(lat.minimal_fds()) for key, lat in res.lattices.items()}
    # In a half without rows every dependency holds, the smallest left sides minimally.
    every = {(1 << b, a) for a in range(len(IDENTITY)) for b in range(len(IDENTITY)) if a != b}
    first, second = found.get("first", every), found.get("second", every)
    rows = [(names_of(x, IDENTITY), IDENTITY[a], "first") for x, a in sorted(first - second)]
    rows += [(names_of(x, IDENTITY), IDENTITY[a], "second") for x, a in sorted(second - first)]
    return spark.createDataFrame(rows, "lhs array<string>, rhs string, only_in string")


def signal_minimal_fds(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal FDs of the detector readings, whose columns hold NULL, NaN and both zeros."""
    return discover.fd_discover(table(spark, tables, "hit_signals"))


def pilot_fds_broken(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal FDs of the trial capture that fail in the full hit table."""
    return discover.fds_broken_in(table(spark, tables, "pilot_hits"), hits(spark, tables))


def fds_within_country(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal FDs that hold within every country but not across all hits."""
    return discover.conditional_fds(hits(spark, tables), "country")


def approx_identity_fds(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal identity FDs that hold after deleting at most 1% of rows."""
    return lattice.approx_fd_discover(hits(spark, tables), IDENTITY, 0.01)


def per_file_minimal_fds(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal FDs of each log file's well-formed lines, as report lines per file."""
    fields = _feed_fields(spark, tables)
    lines = table(spark, tables, "crawl_lines")
    well = delimited.well_formed(lines, feed.header_of(fields), FEED_WIDTH)
    cols = delimited.positional_names(FEED_WIDTH)
    data = well.select("src_file", *delimited.positional_columns(well, FEED_WIDTH))
    found = discover.fd_discover_by_slice(data, cols, "src_file")
    line = F.concat(F.lit("["), F.array_join("lhs", ","), F.lit("]:"), F.array_join("rhs", ","))
    return found.select("src_file", line.alias("line"))


# Reasoning over the discovered dependencies


def _hit_search(spark: SparkSession, tables: str):
    df = hits(spark, tables)
    return df, run_search(df)


def hit_closures(spark: SparkSession, tables: str) -> DataFrame:
    """Each column of bot_hits with every column it determines."""
    df = hits(spark, tables)
    cols = list(df.columns)
    det = validate.determined_by(df, [[c] for c in cols], cols)
    rows = []
    for c in cols:
        closure = [a for a in cols if a in det[(c,)]]
        rows.append((c, closure, len(closure)))
    return spark.createDataFrame(rows, "column_name string, closure array<string>, n_closure int")


def hit_canonical_cover(spark: SparkSession, tables: str) -> DataFrame:
    """A non-redundant set of minimal FDs equivalent to all FDs of bot_hits."""
    df, res = _hit_search(spark, tables)
    return discover.fds_frame(spark, fdsets.canonical_cover(res), list(df.columns))


def hit_bcnf_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal FDs of bot_hits whose left side is not a superkey."""
    df, res = _hit_search(spark, tables)
    return discover.fds_frame(spark, fdsets.bcnf_violations(res), list(df.columns))


def hit_bcnf_decomposition(spark: SparkSession, tables: str) -> DataFrame:
    """bot_hits split into BCNF parts, each with one key and its distinct rows."""
    df, res = _hit_search(spark, tables)
    cols = list(df.columns)
    rows = []
    for no, (part, key) in enumerate(fdsets.bcnf_decomposition(res), start=1):
        names = names_of(part, cols)
        rows.append((no, names, names_of(key, cols), df.select(*names).distinct().count()))
    return spark.createDataFrame(rows, "table_no int, attrs array<string>, key array<string>, n_rows bigint")


def hit_dependency_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per column of bot_hits: its minimal determinants and the columns it determines alone."""
    _, res = _hit_search(spark, tables)
    return spark.createDataFrame(
        fdsets.dependency_summary(res),
        "column_name string, n_determinants bigint, min_lhs_size int, n_dependents bigint",
    )


# Claims


def claims_minimized(spark: SparkSession, tables: str) -> DataFrame:
    """Stated pairs with no smaller stated left side for the same right side."""
    return claim_checks.minimize_claims(_hit_claims(spark, tables), hits(spark, tables).columns).distinct()


def claims_implied(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each stated dependency follows from the other stated ones."""
    return claim_checks.implied_claims(_hit_claims(spark, tables), hits(spark, tables).columns)


def claims_verdicts(spark: SparkSession, tables: str, verdict_table: str | None = None) -> DataFrame:
    """Verdicts of every claim on bot_hits, upserted into a versioned table by claim.

    ``verdict_table`` defaults to a fresh folder under ``spark.checkpoint.dir``.
    """
    df = hits(spark, tables)
    verdicts = claim_checks.check_claims(df, _hit_claims(spark, tables))
    target = verdict_table or report.scratch_dir(spark, "verdicts")
    merged = claim_checks.upsert_verdicts(spark, verdicts, target)
    return merged.select("claim_id", "status", "n_lhs_classes", "n_joint_classes")


def line_claims_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts of the positional claims on the well-formed log lines."""
    fields = _feed_fields(spark, tables)
    cols = delimited.positional_names(FEED_WIDTH)
    well = delimited.well_formed(table(spark, tables, "crawl_lines"), feed.header_of(fields), FEED_WIDTH)
    data = well.select(*delimited.positional_columns(well, FEED_WIDTH))
    resolved = resolve_claims(table(spark, tables, "dep_claims"), cols, target="crawl_lines", positional=True)
    return claim_checks.check_claims(data, resolved)


def claims_graded(spark: SparkSession, tables: str) -> DataFrame:
    """Each claim and right-side column graded minimal, non_minimal or false."""
    return claim_checks.grade_claims(hits(spark, tables), _hit_claims(spark, tables))


def claims_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Day-by-day verdicts of each claim."""
    return claim_checks.daily_verdicts(hits(spark, tables), _hit_claims(spark, tables), F.to_date("ts"))


def claims_error(spark: SparkSession, tables: str) -> DataFrame:
    """g3 error of each claim."""
    return claim_checks.claims_g3(hits(spark, tables), _hit_claims(spark, tables))


# Checks of single dependencies


def ip_geo_check(spark: SparkSession, tables: str) -> DataFrame:
    return validate.fd_check(hits(spark, tables), ["client_ip"], ["asn", "country", "continent"])


def ip_dependents(spark: SparkSession, tables: str) -> DataFrame:
    return validate.fd_dependents(hits(spark, tables), ["client_ip"])


def single_column_checks(spark: SparkSession, tables: str) -> DataFrame:
    return validate.fd_check_batch(hits(spark, tables))


def asn_country_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return validate.fd_check_by_shard(hits(spark, tables), ["asn"], ["country"], F.to_date("ts"))


def bot_name_violations(spark: SparkSession, tables: str) -> DataFrame:
    return validate.fd_violations(hits(spark, tables), ["bot_id"], ["bot_name"])


def ip_asn_violation_rows(spark: SparkSession, tables: str) -> DataFrame:
    return validate.fd_violation_rows(hits(spark, tables), ["client_ip"], ["asn"], ["hit_id", "client_ip", "asn", "ts"])


def bot_name_violations_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Conflicts of bot_id -> bot_name that remain after normalising the names.

    Names are normalised once per distinct (bot_id, bot_name) pair, after
    the rows are combined, so the Python step sees no more than the pairs.
    """
    df = hits(spark, tables).where(F.col("bot_id").isNotNull())
    pairs = df.groupBy("bot_id", "bot_name").agg(F.count(F.lit(1)).alias("_n"))
    normal = pairs.select("bot_id", "bot_name", "_n", normal_name(F.col("bot_name")).alias("_norm"))
    per_bot = normal.groupBy("bot_id").agg(
        F.count_distinct(F.struct("_norm")).alias("n_normal_values"),
        F.count(F.lit(1)).alias("n_raw_values"),
        F.sum("_n").cast("long").alias("n_rows"),
    )
    return per_bot.where(F.col("n_normal_values") > 1).select(
        "bot_id", F.col("n_normal_values").cast("long"), F.col("n_raw_values").cast("long"), "n_rows"
    )


def agent_violations_top20(spark: SparkSession, tables: str) -> DataFrame:
    df = hits(spark, tables).where(F.col("bot_id").isNotNull())
    out = validate.fd_violations_topk(df, ["bot_id"], ["user_agent"], k=20)
    return out.select("rank", "bot_id", F.col("n_rhs_values").cast("long").alias("n_agents"), "n_rows")


def hit_id_key_check(spark: SparkSession, tables: str) -> DataFrame:
    return profile.key_check(hits(spark, tables), ["hit_id"])


def directory_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """bot_id -> (bot_name, operator) across the directory and the hits together.

    Hits are combined to distinct (bot_id, bot_name, operator) with counts
    before the directory is joined, so a hot bot costs one row per task.
    """
    directory = table(spark, tables, "crawlers").select("bot_id", "bot_name", "operator")
    logged = hits(spark, tables).where(F.col("bot_id").isNotNull()).select("bot_id", "bot_name", "operator")
    per_pair = logged.groupBy("bot_id", "bot_name", "operator").agg(F.count(F.lit(1)).alias("_n"))
    both = directory.unionByName(per_pair.select("bot_id", "bot_name", "operator"))
    names = both.select("bot_id", "bot_name").distinct().groupBy("bot_id").agg(F.count(F.lit(1)).alias("n_names"))
    ops = both.select("bot_id", "operator").distinct().groupBy("bot_id").agg(F.count(F.lit(1)).alias("n_operators"))
    conflicts = names.join(ops, "bot_id").where((F.col("n_names") > 1) | (F.col("n_operators") > 1))
    listed = directory.select(
        "bot_id", F.col("bot_name").alias("_dn"), F.col("operator").alias("_do"), F.lit(True).alias("_listed")
    )
    same = F.col("bot_name").eqNullSafe(F.col("_dn")) & F.col("operator").eqNullSafe(F.col("_do"))
    off = F.when(F.col("_listed").isNull(), F.lit(None)).when(same, F.lit(0)).otherwise(F.col("_n"))
    per_bot = (
        per_pair.join(jobs.broadcast_if_small(listed), "bot_id", "left")
        .groupBy("bot_id")
        .agg(F.sum("_n").cast("long").alias("n_hits"), F.sum(off).cast("long").alias("n_hits_off"))
    )
    return conflicts.join(per_bot, "bot_id", "left").select(
        "bot_id",
        F.col("n_names").cast("long"),
        F.col("n_operators").cast("long"),
        F.coalesce(F.col("n_hits"), F.lit(0)).cast("long").alias("n_hits"),
        F.when(F.col("n_hits").isNull(), F.lit(0)).otherwise(F.col("n_hits_off")).cast("long").alias("n_hits_off"),
    )


# Profiles


def continent_country(spark: SparkSession, tables: str) -> DataFrame:
    return profile.project_attributes(hits(spark, tables), ["continent", "country"])


def bot_pair_count(spark: SparkSession, tables: str) -> DataFrame:
    return profile.distinct_count(hits(spark, tables), ["bot_id", "bot_name"])


def geo_classes(spark: SparkSession, tables: str) -> DataFrame:
    return profile.equivalence_classes(hits(spark, tables), ["country", "continent"])


def bot_class_sizes(spark: SparkSession, tables: str) -> DataFrame:
    return profile.equivalence_class_sizes(hits(spark, tables), ["bot_id"])


def top_bots(spark: SparkSession, tables: str) -> DataFrame:
    return profile.largest_classes(hits(spark, tables), ["bot_id"], k=10)


SIX = ["bot_id", "bot_name", "operator", "asn", "country", "continent"]


def six_column_cardinalities(spark: SparkSession, tables: str) -> DataFrame:
    return profile.subset_cardinalities(hits(spark, tables), SIX)


def six_column_estimates(spark: SparkSession, tables: str) -> DataFrame:
    return profile.approx_subset_cardinalities(hits(spark, tables), SIX)


def hit_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profile.column_profile(hits(spark, tables))


def hit_column_estimates(spark: SparkSession, tables: str) -> DataFrame:
    return profile.approx_column_cardinality(hits(spark, tables))


def replayed_hits(spark: SparkSession, tables: str) -> DataFrame:
    return profile.duplicate_rows(hits(spark, tables), "hit_id")


# The text log


def log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "crawl_lines")


def log_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The log as string columns column1..column15 (fails on short lines)."""
    return delimited.scan_delimited(log_lines(spark, tables), width=FEED_WIDTH)


def log_field_counts(spark: SparkSession, tables: str) -> DataFrame:
    return delimited.field_counts(log_lines(spark, tables))


def log_field_counts_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return delimited.field_counts_by_file(log_lines(spark, tables))


def log_duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    return delimited.duplicate_lines(log_lines(spark, tables))


def log_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    fields = _feed_fields(spark, tables)
    return delimited.file_audit(log_lines(spark, tables), feed.header_of(fields), len(fields))


def log_typed(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The log as typed rows, written to ``output`` (kept/ and rejected/) and read back."""
    output = output or f"{report.scratch_dir(spark, 'typed')}/out"
    kept, rejected = feed.typed_scan(log_lines(spark, tables), _feed_fields(spark, tables))
    kept.write.parquet(f"{output}/kept")
    rejected.write.parquet(f"{output}/rejected")
    return spark.read.schema(kept.schema).parquet(f"{output}/kept")


def log_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """The text job on the log lines, width 15 (fails on short lines)."""
    return jobs.text_job(spark, log_lines(spark, tables), width=FEED_WIDTH)


def log_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    fields = _feed_fields(spark, tables)
    out = f"{report.scratch_dir(spark, 'quarantine')}/out"
    return jobs.quarantine_job(spark, log_lines(spark, tables), feed.header_of(fields), len(fields), output=out)


def log_typed_job(spark: SparkSession, tables: str) -> DataFrame:
    """Minimal FDs of the typed log, which is parsed once; the report is a text file."""
    out = f"{report.scratch_dir(spark, 'report')}/out"
    jobs.table_job(spark, log_typed(spark, tables).drop("line_id"), out)
    return report.read_report(spark, out)


def hits_table_job(spark: SparkSession, tables: str) -> DataFrame:
    out = f"{report.scratch_dir(spark, 'report')}/out"
    jobs.table_job(spark, f"{tables.rstrip('/')}/bot_hits.parquet", out)
    return report.read_report(spark, out)


def hits_resumable_job(spark: SparkSession, tables: str) -> DataFrame:
    out = f"{report.scratch_dir(spark, 'report')}/out"
    jobs.resumable_table_job(spark, f"{tables.rstrip('/')}/bot_hits.parquet", out)
    return report.read_report(spark, out)


def hits_joined_job(spark: SparkSession, tables: str) -> DataFrame:
    cols = ["facts.bot_id", "facts.bot_name", "facts.operator", "dimension.category", "dimension.verified",
            "facts.method", "facts.status", "facts.verdict"]
    out = f"{report.scratch_dir(spark, 'report')}/out"
    jobs.joined_job(spark, hits(spark, tables), table(spark, tables, "crawlers"), "bot_id", cols, output=out)
    return report.read_report(spark, out)


# Streams


def _stream_of(spark: SparkSession, tables: str, name: str) -> DataFrame:
    path = f"{tables.rstrip('/')}/{name}.parquet"
    return batches.file_stream(spark, path, table(spark, tables, name).schema)


def streamed_identity_fds(spark: SparkSession, tables: str, checkpoint: str | None = None) -> DataFrame:
    """Minimal identity FDs kept up to date while hits stream in; the set after the last batch."""
    checkpoint = checkpoint or report.scratch_dir(spark, "stream-fds")
    q = profiles.stream_minimal_fds(_stream_of(spark, tables, "bot_hits").select(*IDENTITY), IDENTITY, checkpoint)
    batches.run_to_end(q)
    return profiles.current_fds(spark, checkpoint)


def streamed_ip_violations(spark: SparkSession, tables: str, checkpoint: str | None = None) -> DataFrame:
    """Addresses breaking client_ip -> asn, kept up to date while hits stream in."""
    checkpoint = checkpoint or report.scratch_dir(spark, "stream-violations")
    stream = _stream_of(spark, tables, "bot_hits")
    q = profiles.stream_violations(stream, "client_ip", "asn", "ts", checkpoint)
    batches.run_to_end(q)
    schema = stream.groupBy("client_ip", "asn").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).schema
    return profiles.current_violations(spark, checkpoint, "client_ip", "asn", schema)


def streamed_claim_windows(spark: SparkSession, tables: str, checkpoint: str | None = None) -> DataFrame:
    """Per claim and hour of ts, whether the claim holds, over hits streaming in."""
    from tabledeps.functions.names import checkable

    checkpoint = checkpoint or report.scratch_dir(spark, "stream-windows")
    todo = checkable(_hit_claims(spark, tables))
    q = profiles.stream_claim_windows(_stream_of(spark, tables, "bot_hits"), todo, "ts", checkpoint)
    batches.run_to_end(q)
    return profiles.current_windows(spark, checkpoint)


def streamed_quarantine(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Log lines set aside as they land, with their reason."""
    fields = _feed_fields(spark, tables)
    root = out or report.scratch_dir(spark, "stream-quarantine")
    q = profiles.stream_quarantine(_stream_of(spark, tables, "crawl_lines"), feed.header_of(fields), len(fields),
                                   f"{root}/out", f"{root}/checkpoint")
    batches.run_to_end(q)
    return spark.read.parquet(f"{root}/out/quarantine").drop("batch")


# Across tables


def hit_owners(spark: SparkSession, tables: str) -> DataFrame:
    """The network and country that owned each hit's address block when it happened, beside the logged network."""
    block = F.concat(F.substring_index("client_ip", ".", 2), F.lit(".0.0/16"))
    logged = hits(spark, tables).select("hit_id", "asn", "ts", block.alias("ip_prefix")).dropDuplicates(["hit_id"])
    ranges = table(spark, tables, "asn_ranges").select("ip_prefix", "valid_from", "asn", "country")
    found = asof_join(logged, ranges, ["ip_prefix"], "ts", "valid_from")
    owner = F.col("in_force.asn")
    return found.select("hit_id", "asn", owner.alias("owner_asn"), F.col("in_force.country").alias("owner_country"), (F.col("asn") == owner).alias("agrees"))


def column_inclusions(spark: SparkSession, tables: str) -> DataFrame:
    """Columns that draw all their values from another column of any table: possible foreign keys."""
    names = ["bot_hits", "crawlers", "asn_ranges", "crawl_lines", "feed_columns", "dep_claims"]
    return inclusion_dependencies({name: table(spark, tables, name) for name in names})


def repaired_hits(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Corrections that give each bot one name and one operator.

    The repaired hits go to ``output``, by default a fresh folder under ``spark.checkpoint.dir``.
    """
    output = output or f"{report.scratch_dir(spark, 'repair')}/bot_hits"
    return repair_table(hits(spark, tables), "bot_id", ["bot_name", "operator"], output)
