"""Data-quality checks over the enriched chain.

The five checks share one shape: a row predicate, a severity and a tolerated failure
rate. Every report is computed in a single aggregation pass; flagged rows are never
removed from the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmetrics.functions.times import utc_date
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings


@dataclass(frozen=True)
class CheckRule:
    """One quality check: row predicate, severity and the failure rate it tolerates."""

    name: str
    description: str
    severity: str
    predicate: Callable[[ChainSettings], Column]
    # Largest failure rate that still passes; None means the check never fails.
    max_failure_rate: Callable[[ChainSettings], float | None]
    sample_columns: tuple[str, ...]


def _zero(_: ChainSettings) -> float:
    return 0.0


CHECKS: tuple[CheckRule, ...] = (
    CheckRule(
        "null_zero_bid",
        "Contracts whose bid is missing or not positive; such quotes are not tradeable.",
        "WARN",
        lambda s: F.col("bid").isNull() | (F.col("bid") <= 0),
        _zero,
        ("bid", "ask"),
    ),
    CheckRule(
        "bid_ask_inversion",
        "Crossed quotes where the bid is above the ask.",
        "ERROR",
        lambda s: F.col("bid") > F.col("ask"),
        _zero,
        ("bid", "ask"),
    ),
    CheckRule(
        "iv_null_rate",
        "Share of contracts without an implied volatility must not exceed the tolerance.",
        "ERROR",
        lambda s: F.col("implied_volatility").isNull(),
        lambda s: s.iv_null_tolerance,
        ("bid", "ask", "mid_price", "dte", "spot_price"),
    ),
    CheckRule(
        "volume_oi_outlier",
        "Contracts whose day's volume exceeds the outlier multiple of open interest.",
        "WARN",
        lambda s: (F.col("open_interest") > 0)
        & (F.col("volume") > F.lit(s.volume_oi_multiple) * F.col("open_interest")),
        lambda s: None,
        ("volume", "open_interest", "ratio"),
    ),
    CheckRule(
        "negative_dte",
        "Contracts with negative days to expiration.",
        "ERROR",
        lambda s: F.col("dte") < 0,
        _zero,
        ("dte",),
    ),
)

CHECK_NAMES = tuple(c.name for c in CHECKS)
REPORT_COLUMNS = (
    "suite_order", "check_name", "description", "failed_count", "total_count",
    "passed", "severity", "failure_rate", "status",
)


def check_by_name(name: str) -> CheckRule:
    for rule in CHECKS:
        if rule.name == name:
            return rule
    raise KeyError(name)


def flag(rule: CheckRule, settings: ChainSettings = DEFAULT_SETTINGS) -> Column:
    """The check's row predicate with NULL read as not flagged."""
    return F.coalesce(rule.predicate(settings), F.lit(False))


def _check_results(grouped_counts: DataFrame, keys: list[str], settings: ChainSettings) -> DataFrame:
    """Turn one row of counts per group into one row per (group, check)."""
    total = F.col("total_count")
    structs = []
    for order, rule in enumerate(CHECKS, start=1):
        failed = F.col(f"failed_{order}")
        rate = F.coalesce(F.try_divide(failed.cast("double"), total.cast("double")), F.lit(0.0))
        tolerance = rule.max_failure_rate(settings)
        passed = F.lit(True) if tolerance is None else rate <= F.lit(tolerance)
        structs.append(F.struct(
            F.lit(order).alias("suite_order"),
            F.lit(rule.name).alias("check_name"),
            F.lit(rule.description).alias("description"),
            failed.alias("failed_count"),
            total.alias("total_count"),
            passed.alias("passed"),
            F.lit(rule.severity).alias("severity"),
            rate.alias("failure_rate"),
            F.when(passed, F.lit("PASS")).otherwise(F.lit(rule.severity)).alias("status"),
        ))
    return grouped_counts.select(*keys, F.inline(F.array(*structs)))


def _count_aggregates(settings: ChainSettings) -> list[Column]:
    counts = [F.count(F.lit(1)).alias("total_count")]
    counts += [
        F.count_if(flag(rule, settings)).alias(f"failed_{i}")
        for i, rule in enumerate(CHECKS, start=1)
    ]
    return counts


def quality_report(enriched: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Five-row report, one per check in suite order, from a single aggregation pass.

    An empty chain gives five passing rows with failure rate 0.0.
    """
    counts = enriched.agg(*_count_aggregates(settings))
    return _check_results(counts, [], settings).select(*REPORT_COLUMNS)


def single_check(enriched: DataFrame, name: str, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One check's result row: name, description, counts, verdict, rate and status."""
    return quality_report(enriched, settings).where(F.col("check_name") == name).select(
        "check_name", "description", "failed_count", "total_count", "passed",
        "severity", "failure_rate", "status",
    )


def quality_report_by_ticker(enriched: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The five checks per ticker; partial counts are combined map-side before the shuffle."""
    counts = enriched.groupBy("ticker").agg(*_count_aggregates(settings))
    return _check_results(counts, ["ticker"], settings).select(
        "ticker", "check_name", "failed_count", "total_count", "failure_rate", "passed", "status",
    )


def failed_errors_by(enriched: DataFrame, keys: list[str], settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per group of rows: their number as ``rows``, and the failed ERROR checks in suite order, joined, as ``failed_error_names``."""
    counts = enriched.groupBy(*keys).agg(*_count_aggregates(settings))
    failed = F.when(~F.col("passed") & (F.col("severity") == "ERROR"), F.struct("suite_order", "check_name"))
    names = F.transform(F.array_sort(F.collect_list(failed)), lambda check: check["check_name"])
    return _check_results(counts, keys, settings).groupBy(*keys).agg(
        F.first("total_count").alias("rows"), F.array_join(names, ", ").alias("failed_error_names")
    )


def quality_gate(report: DataFrame) -> DataFrame:
    """Verdict row: DEGRADED when any ERROR check failed, else SUCCESS; warnings never degrade."""
    failed_error = ~F.col("passed") & (F.col("severity") == "ERROR")
    failed_warn = ~F.col("passed") & (F.col("severity") == "WARN")
    names = F.array_sort(F.collect_list(
        F.when(failed_error, F.struct(F.col("suite_order"), F.col("check_name")))
    ))
    gate = report.agg(
        F.count_if(failed_error).cast("int").alias("failed_errors"),
        F.count_if(failed_warn).cast("int").alias("failed_warnings"),
        F.array_join(F.transform(names, lambda s: s["check_name"]), ", ").alias("failed_error_names"),
    )
    return gate.withColumn(
        "verdict", F.when(F.col("failed_errors") > 0, F.lit("DEGRADED")).otherwise(F.lit("SUCCESS"))
    )


def row_flags(enriched: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every row with the names of the checks that flag it, in suite order."""
    flags = F.array_compact(F.array(*[
        F.when(flag(rule, settings), F.lit(rule.name)) for rule in CHECKS
    ]))
    return enriched.select(
        "contract_symbol", "landed_at", flags.alias("flags"),
    ).withColumn("n_flags", F.size("flags").cast("int"))


SAMPLE_COLUMNS = (
    "check_name", "sample_rank", "contract_symbol", "ticker", "expiration", "option_type",
    "strike", "bid", "ask", "mid_price", "dte", "spot_price", "volume", "open_interest", "ratio",
)


def failure_samples(
    enriched: DataFrame, unfloored_days: Column, settings: ChainSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Up to ``sample_size`` flagged rows per check, taken even when the check passes.

    ``negative_dte`` is judged and shown by ``unfloored_days``, since the chain's own days to
    expiration are never below zero; the other checks show the chain's.

    One scan: each row is exploded into the checks that flag it, and a per-check
    ``row_number() <= n`` lets Spark keep only the top rows of each task before the
    shuffle, so a check flagging most of the table never sorts it all in one task.
    """
    ratio = F.round(F.try_divide(F.col("volume"), F.col("open_interest")), 1)
    flagged = enriched.select(
        "*",
        ratio.alias("ratio"),
        F.explode(F.array_compact(F.array(*[
            F.when(unfloored_days < 0 if rule.name == "negative_dte" else flag(rule, settings), F.lit(rule.name))
            for rule in CHECKS
        ]))).alias("check_name"),
        unfloored_days.alias("_unfloored"),
    ).withColumn("dte", F.when(F.col("check_name") == "negative_dte", F.col("_unfloored")).otherwise(F.col("dte")))
    outlier = F.col("check_name") == "volume_oi_outlier"
    order = Window.partitionBy("check_name").orderBy(
        F.when(outlier, F.col("ratio")).desc_nulls_last(),
        F.col("contract_symbol").asc_nulls_last(),
        F.col("landed_at").asc_nulls_last(),
    )
    ranked = flagged.withColumn("sample_rank", F.row_number().over(order)).where(
        F.col("sample_rank") <= settings.sample_size
    )
    keep = {rule.name: set(rule.sample_columns) for rule in CHECKS}
    out = []
    for c in SAMPLE_COLUMNS:
        if c in ("check_name", "sample_rank", "contract_symbol", "ticker", "expiration",
                 "option_type", "strike"):
            out.append(F.col(c))
            continue
        users = [name for name, cols in keep.items() if c in cols]
        out.append(F.when(F.col("check_name").isin(users), F.col(c)).alias(c))
    return ranked.select(*out).withColumn("sample_rank", F.col("sample_rank").cast("int"))


def top_volume_outliers(typed: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS, n: int = 3) -> DataFrame:
    """The ``n`` rows with the highest rounded volume/OI ratio among volume outliers.

    ``orderBy().limit()`` plans as a top-k that keeps ``n`` rows per task, never a full sort.
    """
    rule = check_by_name("volume_oi_outlier")
    ratio = F.round(F.try_divide(F.col("volume"), F.col("open_interest")), 1)
    top = (
        typed.where(flag(rule, settings))
        .select("contract_symbol", "ticker", "expiration", "option_type", "strike",
                "volume", "open_interest", ratio.alias("ratio_display"), "landed_at")
        .orderBy(F.col("ratio_display").desc(), F.col("contract_symbol").asc_nulls_last(),
                 F.col("landed_at").asc_nulls_last())
        .limit(n)
    )
    # The window only numbers the n rows that survive the top-k.
    rank = F.row_number().over(Window.orderBy(
        F.col("ratio_display").desc(), F.col("contract_symbol").asc_nulls_last(),
        F.col("landed_at").asc_nulls_last()))
    return top.select(
        rank.cast("int").alias("rank"), "contract_symbol", "ticker", "expiration",
        "option_type", "strike", "volume", "open_interest", "ratio_display",
    )


# Counts of the reports by place, and the check whose flags each one counts.
_PLACE_COUNTS = {
    "null_zero_bid": "null_zero_bid", "bid_ask_inversion": "bid_ask_inversion",
    "iv_null": "iv_null_rate", "volume_oi_outlier": "volume_oi_outlier",
}


def _counts_by(enriched: DataFrame, keys: list[str], settings: ChainSettings) -> DataFrame:
    return enriched.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *(
        F.count_if(flag(check_by_name(check), settings)).alias(name) for name, check in _PLACE_COUNTS.items()
    ))


def _with_verdict(counts: DataFrame, settings: ChainSettings) -> DataFrame:
    rate = F.coalesce(F.try_divide(F.col("iv_null").cast("double"), F.col("rows").cast("double")), F.lit(0.0))
    return counts.withColumn("iv_null_rate", rate).withColumn(
        "degraded",
        (F.col("bid_ask_inversion") > 0) | (F.col("iv_null_rate") > F.lit(settings.iv_null_tolerance)),
    )


def quality_report_by_partition(enriched: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Row and flag counts per (ticker, expiration) store partition; NULL expiration is a group."""
    return _with_verdict(_counts_by(enriched, ["ticker", "expiration"], settings), settings)


def quality_report_all_levels(enriched: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Row and flag counts for every combination of ticker, expiration and landing day, and in total.

    ``level`` names the columns that a row is about; the others are NULL. The chain is read once: it is counted per ticker, expiration
    and day, and only these counts are summed further. An empty chain still has its total, of 0 rows.
    """
    keys = ["ticker", "expiration", "landed_day"]
    finest = _counts_by(enriched.withColumn("landed_day", utc_date("landed_at")), keys, settings)
    names = ["rows", *_PLACE_COUNTS]
    # One row that counts nothing gives an empty chain its total; other levels drop it again.
    nothing = enriched.sparkSession.range(1).select(
        *(F.lit(None).cast(finest.schema[k].dataType).alias(k) for k in keys), *(F.lit(0).cast("long").alias(n) for n in names)
    )
    levels = finest.unionByName(nothing).cube(*keys).agg(
        *(F.sum(n).alias(n) for n in names),
        F.concat_ws(",", *(F.when(F.grouping(k) == 0, F.lit(k)) for k in keys)).alias("level"),
    )
    levels = levels.withColumn("level", F.when(F.col("level") == "", "all").otherwise(F.col("level")))
    counted = levels.where((F.col("rows") > 0) | (F.col("level") == "all"))
    return _with_verdict(counted.select("level", *keys, *names), settings)


def iv_null_reasons(enriched: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ticker, why implied volatility is missing: the first matching reason per row.

    The reasons partition the NULL rows: a row that has valid inputs, is not expired and
    prices above its no-arbitrage floor can only lack a root because it is above BS(cap).
    """
    s, k, mid = F.col("spot_price"), F.col("strike"), F.col("mid_price")
    t = F.col("dte") / F.lit(settings.days_per_year)
    w = F.when(F.lower(F.col("option_type")).startswith("c"), F.lit(1.0)).otherwise(F.lit(-1.0))
    discounted = k * F.exp(-F.lit(settings.risk_free_rate) * t)
    floor = F.greatest(w * (s - discounted), F.lit(0.0))
    missing = (
        F.col("option_type").isNull() | s.isNull() | k.isNull() | F.col("dte").isNull() | mid.isNull()
    )
    reason = (
        F.when(missing, "missing_input")
        .when(F.col("dte") == 0, "expired")
        .when((mid <= 0) | (s <= 0) | (k <= 0), "nonpositive_input")
        .when(mid <= floor, "below_intrinsic")
        .otherwise("above_cap")
    )
    return (
        enriched.where(F.col("implied_volatility").isNull())
        .groupBy("ticker", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
