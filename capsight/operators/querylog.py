"""Query-log profiles: traffic, latency, failures, slow query shapes, writes.

Every profile starts from :func:`scope_log`, which keeps the initial queries
of the profiled database inside the lookback, drops rows that were collected
twice and absorbs schema drift.  Buckets are half-open, epoch-aligned UTC
intervals computed with integer arithmetic, so ``00:29:59`` and ``00:30:00``
land in different buckets whatever the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import ProfileConfig
from capsight.functions.columns import bucket_bounds, fingerprint, micros, user_group, utc_date

FINISHED = ("QueryFinish",)
OUTCOME_TYPES = ("QueryFinish", "ExceptionBeforeStart", "ExceptionWhileProcessing")
READ_WRITE_KINDS = ("Select", "Insert")

# Exception text fragments, matched lower-cased, that mark a denial or a timeout.
DENIAL_MARKERS = ("access_denied", "not allowed", "permission")
TIMEOUT_MARKERS = ("timeout", "timed out")

_DAY_US = 86_400_000_000


def conform_log(log: DataFrame) -> DataFrame:
    """Absorb schema drift between server versions.

    ``user`` falls back to ``initial_user``; missing or null byte, memory,
    write and error columns become 0 and a missing exception text ''.
    """
    cols = set(log.columns)

    def have(name: str, default: Column) -> Column:
        return F.coalesce(F.col(name), default) if name in cols else default

    out = log
    user = F.col("user") if "user" in cols else F.lit(None).cast("string")
    initial = F.col("initial_user") if "initial_user" in cols else F.lit(None).cast("string")
    out = out.withColumn("user", F.coalesce(user, initial))
    for name in ("read_bytes", "memory_usage", "written_rows", "written_bytes"):
        out = out.withColumn(name, have(name, F.lit(0).cast("bigint")))
    out = out.withColumn("exception_code", have("exception_code", F.lit(0).cast("int")))
    out = out.withColumn("exception", have("exception", F.lit("")))
    return out


def lookback_filter(cfg: ProfileConfig, history_us: int | None = None) -> Column:
    """``as_of - history <= event_time <= as_of``; the logged ``event_date`` has no say in it."""
    hist = cfg.history_us if history_us is None else history_us
    lo_us, hi_us = cfg.as_of_us - hist, cfg.as_of_us
    et = micros("event_time")
    cond = (et >= F.lit(lo_us)) & (et <= F.lit(hi_us))
    ts_cond = (F.col("event_time") >= F.timestamp_micros(F.lit(lo_us))) & (
        F.col("event_time") <= F.timestamp_micros(F.lit(hi_us)))
    return ts_cond & cond


def lookback_days(cfg: ProfileConfig, history_us: int | None = None) -> Column:
    """The UTC days of the lookback, by which a cleaned log skips whole partitions."""
    first, last = ((us // _DAY_US) for us in (cfg.as_of_us - (cfg.history_us if history_us is None else history_us), cfg.as_of_us))
    return F.col("utc_date").between(*(F.date_from_unix_date(F.lit(day).cast("int")) for day in (first, last)))


def scope_log(
    log: DataFrame,
    cfg: ProfileConfig,
    kinds: Sequence[str] = READ_WRITE_KINDS,
    types: Sequence[str] = FINISHED,
    *,
    lookback: bool = True,
    history_us: int | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Rows a profile may use: initial queries of ``cfg.database`` of the given kinds and types.

    Rows equal in every column as read count once (a host's log can be
    collected twice); the comparison happens before conforming, so rows that
    differ only by a null stay apart.  Pass ``dedupe=False`` for a log that
    was already cleaned by :func:`ingest_query_log`.
    """
    cond = (
        (F.col("is_initial_query") == 1)
        & F.col("query_kind").isin(list(kinds))
        & F.col("type").isin(list(types))
        & F.array_contains("databases", cfg.database)
    )
    if lookback:
        cond = cond & lookback_filter(cfg, history_us)
        if "utc_date" in log.columns:
            cond = cond & lookback_days(cfg, history_us)
    out = log.filter(cond)
    if dedupe:
        out = out.dropDuplicates()
    return conform_log(out)


def with_user_group(log: DataFrame, human_user: str) -> DataFrame:
    return log.withColumn("user_group", user_group("user", human_user))


def outcome_flags(log: DataFrame) -> DataFrame:
    """``is_failure``, ``is_denied`` and ``is_timeout`` of each conformed row.

    The denial and timeout flags read the exception text alone; profiles
    count them only among failures.
    """
    exc = F.lower(F.coalesce(F.col("exception"), F.lit("")))
    code = F.coalesce(F.col("exception_code"), F.lit(0))
    failure = (code != 0) | (F.coalesce(F.col("exception"), F.lit("")) != "") | (F.col("type") != "QueryFinish")

    def any_of(markers: Sequence[str]) -> Column:
        c = F.lit(False)
        for m in markers:
            c = c | exc.contains(m)
        return c

    return (log.withColumn("is_failure", failure)
            .withColumn("is_denied", any_of(DENIAL_MARKERS))
            .withColumn("is_timeout", any_of(TIMEOUT_MARKERS)))


def classify_queries(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Scoped Selects and Inserts of every outcome with group and outcome flags."""
    s = scope_log(log, cfg, READ_WRITE_KINDS, OUTCOME_TYPES)
    s = outcome_flags(with_user_group(s, cfg.human_user))
    return s.select("query_id", "node_host", "type", "query_kind", "event_time", "user_group",
                    "is_failure", "is_denied", "is_timeout")


def query_fingerprints(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Each finished Select with its literal-masked query shape."""
    s = scope_log(log, cfg, ("Select",), FINISHED)
    return s.select("query_id", "node_host", "query", fingerprint("query").alias("normalized_query"))


def query_shape_changes(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Count and 95th-percentile duration of each query shape on the last day, against the days before it.

    Equal durations of a shape are counted first, so a frequent shape meets in one task only
    with its distinct durations.
    """
    recent = micros("event_time") >= F.lit(cfg.as_of_us - _DAY_US)
    durations = scope_log(log, cfg, ("Select",), FINISHED).groupBy(fingerprint("query").alias("normalized_query"), "query_duration_ms").agg(
        F.count_if(~recent).alias("before"), F.count_if(recent).alias("now"))

    def p95(queries: str) -> Column:
        return F.percentile(F.when(F.col(queries) > 0, F.col("query_duration_ms")), F.lit(0.95), F.col(queries))

    shapes = durations.groupBy("normalized_query").agg(
        F.sum("before").alias("baseline_queries"), F.sum("now").alias("current_queries"), p95("before").alias("baseline_p95_ms"), p95("now").alias("current_p95_ms"))
    return shapes.withColumn("p95_ratio", F.col("current_p95_ms") / F.nullif("baseline_p95_ms", F.lit(0.0)))


def positional_pairs(log: DataFrame, database: str) -> DataFrame:
    """Pair ``databases[i]`` with ``tables[i]`` up to the shorter list.

    Only pairs whose database is ``database`` stay, and the table text is
    kept as logged.  A query on two tables of one listed database therefore
    yields only its first table, as the server's own pairing does.
    """
    exploded = log.select("*", F.posexplode("databases").alias("_pos", "database"))
    return (exploded
            .filter((F.col("_pos") < F.size("tables")) & (F.col("database") == F.lit(database)))
            .withColumn("pos", (F.col("_pos") + 1).cast("int"))
            .withColumn("table", F.get(F.col("tables"), F.col("_pos")))
            .drop("_pos"))


def qualified_pairs(log: DataFrame, database: str) -> DataFrame:
    """One row per table entry that is ``database.x`` or a bare name.

    ``table_db`` is ``database`` and ``table_name`` the text after the first
    dot, or the whole entry when it has no dot.
    """
    t = F.col("_t")
    prefix = f"{database}."
    keep = t.startswith(prefix) | ~t.contains(".")
    name = F.when(t.contains("."), F.expr("substr(_t, instr(_t, '.') + 1)")).otherwise(t)
    return (log.select("*", F.explode("tables").alias("_t"))
            .filter(keep)
            .withColumn("table_db", F.lit(database))
            .withColumn("table_name", name)
            .drop("_t"))


def positional_table_refs(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    s = scope_log(log, cfg, ("Select",), FINISHED)
    return positional_pairs(s, cfg.database).select("query_id", "node_host", "event_time", "pos",
                                                    "database", "table")


def qualified_table_refs(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    s = with_user_group(scope_log(log, cfg, ("Select",), FINISHED), cfg.human_user)
    return qualified_pairs(s, cfg.database).select("query_id", "node_host", "event_time", "user_group",
                                                   "table_db", "table_name")


def _bucketed(df: DataFrame, cfg: ProfileConfig) -> DataFrame:
    start, end = bucket_bounds("event_time", cfg.bucket_us)
    return df.withColumn("start_time", start).withColumn("end_time", end)


def count_reads(scoped: DataFrame, cfg: ProfileConfig, by_user_group: bool = False) -> DataFrame:
    """Positional-pair counts per table and bucket of an already scoped log."""
    refs = _bucketed(positional_pairs(scoped, cfg.database), cfg)
    keys = ["database", "table", "start_time", "end_time"]
    if by_user_group:
        refs = with_user_group(refs, cfg.human_user)
        keys = ["user_group"] + keys
    return refs.groupBy(*keys).agg(F.count(F.lit(1)).alias("queries"))


def reads_by_table(log: DataFrame, cfg: ProfileConfig, by_user_group: bool = False) -> DataFrame:
    """Finished Selects per profiled table and bucket over the lookback."""
    return count_reads(scope_log(log, cfg, ("Select",), FINISHED), cfg, by_user_group)


def reads_by_user_group(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    return reads_by_table(log, cfg, by_user_group=True)


LATENCY_LEVELS = (0.5, 0.95, 0.99)


def latency_profile(log: DataFrame, cfg: ProfileConfig, by_user_group: bool = False,
                    approximate: bool = False, accuracy: int = 10_000, prescoped: bool = False) -> DataFrame:
    """Latency, read volume and peak memory per query kind and bucket.

    ``prescoped=True`` takes a log already deduplicated by :func:`scope_log`.

    Percentiles are exact with linear interpolation; ``approximate=True``
    swaps in ``percentile_approx`` (rank error about n/``accuracy``) for
    groups too large to hold their distinct durations.
    """
    s = _bucketed(scope_log(log, cfg, READ_WRITE_KINDS, FINISHED, dedupe=not prescoped), cfg)
    keys = ["query_kind", "start_time", "end_time"]
    if by_user_group:
        s = with_user_group(s, cfg.human_user)
        keys = ["user_group"] + keys
    dur = F.col("query_duration_ms").cast("double")
    if approximate:
        pct = F.percentile_approx(dur, list(LATENCY_LEVELS), accuracy)
    else:
        pct = F.percentile(dur, list(LATENCY_LEVELS))
    agg = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("queries"),
        pct.alias("_p"),
        F.avg(dur).alias("avg_ms"),
        F.sum("read_bytes").cast("bigint").alias("sum_read_bytes"),
        F.max("memory_usage").cast("bigint").alias("max_memory_usage_bytes"),
    )
    return agg.select(*keys, "queries",
                      F.col("_p")[0].cast("double").alias("p50_ms"),
                      F.col("_p")[1].cast("double").alias("p95_ms"),
                      F.col("_p")[2].cast("double").alias("p99_ms"),
                      "avg_ms", "sum_read_bytes", "max_memory_usage_bytes")


def latency_by_user_group(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    return latency_profile(log, cfg, by_user_group=True)


def count_failures(scoped: DataFrame, cfg: ProfileConfig, by_user_group: bool = False) -> DataFrame:
    """Queries, failures, denials and timeouts per kind and bucket of a scoped log."""
    s = outcome_flags(_bucketed(scoped, cfg))
    keys = ["query_kind", "start_time", "end_time"]
    if by_user_group:
        s = with_user_group(s, cfg.human_user)
        keys = ["user_group"] + keys
    fail = F.col("is_failure")
    return s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(fail).alias("failures"),
        F.count_if(fail & F.col("is_denied")).alias("denials"),
        F.count_if(fail & F.col("is_timeout")).alias("timeouts"),
    )


def failure_profile(log: DataFrame, cfg: ProfileConfig, by_user_group: bool = False) -> DataFrame:
    return count_failures(scope_log(log, cfg, READ_WRITE_KINDS, OUTCOME_TYPES), cfg, by_user_group)


def failures_by_user_group(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    return failure_profile(log, cfg, by_user_group=True)


def slow_queries(log: DataFrame, cfg: ProfileConfig, n: int | None = None,
                 by_user_group: bool = False, prescoped: bool = False) -> DataFrame:
    """The ``n`` Select shapes with the highest p95 duration, overall or per user group.

    Ties go to the smaller kind, then the smaller shape.  Overall, Spark
    plans ``orderBy().limit()`` as a per-partition top-n merge; per group,
    the rank filter becomes a window group limit applied before the shuffle,
    so no task sorts every shape.
    """
    n = cfg.slow_query_limit if n is None else n
    s = scope_log(log, cfg, ("Select",), FINISHED, dedupe=not prescoped)
    s = s.withColumn("normalized_query", fingerprint("query"))
    keys = ["query_kind", "normalized_query"]
    if by_user_group:
        s = with_user_group(s, cfg.human_user)
        keys = ["user_group"] + keys
    dur = F.col("query_duration_ms").cast("double")
    g = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("queries"),
        F.percentile(dur, 0.95).cast("double").alias("p95_query_duration_ms"),
        F.avg(dur).alias("avg_query_duration_ms"),
        F.sum("read_bytes").cast("bigint").alias("sum_read_bytes"),
        F.max("memory_usage").cast("bigint").alias("max_memory_usage_bytes"),
    )
    order = [F.col("p95_query_duration_ms").desc(), F.col("query_kind").asc(), F.col("normalized_query").asc()]
    cols = ["query_kind", "normalized_query", "queries", "p95_query_duration_ms", "avg_query_duration_ms",
            "sum_read_bytes", "max_memory_usage_bytes"]
    if by_user_group:
        w = Window.partitionBy("user_group").orderBy(*order)
        ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
        return ranked.select("user_group", "rank", *cols)
    top = g.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *cols)


def slow_queries_by_user_group(log: DataFrame, cfg: ProfileConfig, n: int | None = None) -> DataFrame:
    return slow_queries(log, cfg, n, by_user_group=True)


def writes_by_table(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Finished Inserts and rows written per profiled table and bucket."""
    s = scope_log(log, cfg, ("Insert",), FINISHED)
    refs = _bucketed(positional_pairs(s, cfg.database), cfg)
    return refs.groupBy("database", "table", "start_time", "end_time").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum("written_rows").cast("bigint").alias("rows"),
    )


def written_volume(cfg: ProfileConfig, log: DataFrame | None = None, part_log: DataFrame | None = None,
                   parts: DataFrame | None = None, first_replica_hosts: DataFrame | None = None) -> DataFrame:
    """Write volume per bucket from the best available source.

    The query log's Insert records win when they carry ``written_rows`` and
    ``written_bytes``; otherwise daily ``NewPart`` events of the part log;
    otherwise active first-replica parts by day of modification.  Figures a
    source lacks are 0 and ``method`` names the source used.
    """
    cols = ["start_time", "end_time", "queries", "written_rows", "written_bytes", "method"]
    if log is not None and {"written_rows", "written_bytes"} <= set(log.columns):
        s = _bucketed(scope_log(log, cfg, ("Insert",), FINISHED, history_us=cfg.range_history_us), cfg)
        return s.groupBy("start_time", "end_time").agg(
            F.count(F.lit(1)).alias("queries"),
            F.sum("written_rows").cast("bigint").alias("written_rows"),
            F.sum("written_bytes").cast("bigint").alias("written_bytes"),
        ).withColumn("method", F.lit("query_log.written_bytes")).select(*cols)
    day = 86_400_000_000
    if part_log is not None:
        lo = cfg.as_of_us - cfg.range_history_us
        pl = part_log.filter((F.col("event_type") == "NewPart") & (F.col("database") == cfg.database)
                             & (micros("event_time") >= lo) & (micros("event_time") <= cfg.as_of_us))
        start, end = bucket_bounds("event_time", day)
        size = F.col("bytes_compressed_on_disk") if "bytes_compressed_on_disk" in part_log.columns else (
            F.col("bytes_on_disk") if "bytes_on_disk" in part_log.columns else F.lit(0))
        rows = F.col("rows") if "rows" in part_log.columns else F.lit(0)
        return (pl.withColumn("start_time", start).withColumn("end_time", end)
                .groupBy("start_time", "end_time")
                .agg(F.count(F.lit(1)).alias("queries"),
                     F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("written_rows"),
                     F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("written_bytes"))
                .withColumn("method", F.lit("part_log.new_part")).select(*cols))
    if parts is None:
        raise ValueError("no source for the write volume")
    p = parts.filter((F.col("active") == 1) & (F.col("database") == cfg.database))
    if first_replica_hosts is not None:
        p = p.join(first_replica_hosts, p["node_host"] == first_replica_hosts["host_name"], "left_semi")
    start, end = bucket_bounds("modification_time", day)
    return (p.withColumn("start_time", start).withColumn("end_time", end)
            .groupBy("start_time", "end_time")
            .agg(F.count(F.lit(1)).alias("queries"), F.sum("rows").cast("bigint").alias("written_rows"),
                 F.sum("bytes_on_disk").cast("bigint").alias("written_bytes"))
            .withColumn("method", F.lit("parts.modification_time")).select(*cols))


# Registered time types and the factor from their integer unit to seconds.
EPOCH_UNITS = {
    "int64_unix_seconds": 1,
    "int64_unix_milliseconds": 1_000,
    "int64_unix_microseconds": 1_000_000,
    "int64_unix_nanoseconds": 1_000_000_000,
}


def _strftime_to_java(fmt: str) -> str:
    # strftime directives used by time registries, and their Java equivalents.
    table = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss", "%F": "yyyy-MM-dd",
             "%T": "HH:mm:ss"}
    out, i = [], 0
    while i < len(fmt):
        if fmt[i] == "%" and fmt[i:i + 2] in table:
            out.append(table[fmt[i:i + 2]])
            i += 2
        else:
            ch = fmt[i]
            out.append(f"'{ch}'" if ch.isalpha() else ch)
            i += 1
    return "".join(out)


def normalize_time(value: Column, time_type: "Column | str", fmt: str | None = None) -> Column:
    """Whole-second UTC timestamp of a time value of any registered type.

    ``value`` is text (or a timestamp); ``time_type`` a type name or a column
    of type names.  Integer epochs are divided by their unit rounding toward
    negative infinity; text is parsed as UTC; anything unparseable, and any
    unknown type, gives null.
    """
    tt = F.lit(time_type) if isinstance(time_type, str) else time_type
    text = value.cast("string")
    java_fmt = _strftime_to_java(fmt or "%Y-%m-%d %H:%M:%S")
    as_int = text.try_cast("bigint")
    expr = F.when(tt == "datetime", F.date_trunc("second", value.try_cast("timestamp")))
    for name, unit in EPOCH_UNITS.items():
        # (x - pmod(x, unit)) / unit is floor division, also for negative epochs.
        secs = as_int if unit == 1 else (as_int - F.pmod(as_int, F.lit(unit))) / F.lit(unit)
        expr = expr.when(tt == name, F.timestamp_seconds(secs.cast("bigint")))
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(java_fmt + " Z"))
    expr = expr.when(tt == "string", parsed)
    return expr.otherwise(F.lit(None).cast("timestamp"))


def normalize_event_time(df: DataFrame, column: str, time_type: "Column | str", fmt: str | None = None,
                         out: str = "event_time_norm") -> DataFrame:
    return df.withColumn(out, normalize_time(F.col(column), time_type, fmt))


def ingest_query_log(raw: DataFrame, path: str) -> DataFrame:
    """Clean the raw query-log export once and write it partitioned by UTC day.

    Rows collected twice are dropped before conforming; ``utc_date`` is the
    UTC day of ``event_time`` (the logged ``event_date`` is the server's local
    day and is kept as it is).  Partitions are overwritten dynamically, so a
    rerun or a restart after a failure replaces the days it writes and never
    appends them twice.  Returns the written table, read back.

    One exchange by ranges of (day, query id) serves both the comparison of rows
    and the writing: a busy day is split over as many tasks as its rows ask for.
    """
    ranged = raw.withColumn("utc_date", utc_date("event_time")).repartitionByRange("utc_date", "query_id")
    cleaned = conform_log(ranged.dropDuplicates())
    cols = ["query_id", "node_host", "event_date", "utc_date", "event_time", "type", "is_initial_query",
            "query_kind", "databases", "tables", "query", "user", "initial_user", "query_duration_ms",
            "read_bytes", "written_rows", "memory_usage", "exception_code", "exception"]
    extra = [c for c in cleaned.columns if c not in cols]
    (cleaned.select(*cols, *extra)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("utc_date").parquet(path))
    spark = raw.sparkSession
    return spark.read.parquet(path).select(*cols)
