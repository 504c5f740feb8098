"""The ad funnel: per-row flags and the conditional sums behind every report.

Two rule sets exist. ``"sql"`` is the definition of the SQL location report;
``"core"`` is the definition shared by the per-dimension reports. They differ in
six of the nine metrics (``billed`` means ``iseffective = 1 AND isbilling = 1``):

========  =======================================  ==================================================
metric    sql                                      core
========  =======================================  ==================================================
origin    requestmode = 1 AND processnode >= 1     requestmode = 1 AND processnode IN (1, 2, 3)
valid     requestmode = 1 AND processnode >= 2     requestmode = 1 AND processnode IN (2, 3)
ad        requestmode = 1 AND processnode = 3      same
joiner    billed AND isbid = 1                     billed
suc       billed AND adorderid != 0                billed AND iswin = 1 AND adorderid != 0
shower    requestmode = 2 AND iseffective = 1      same
cli       requestmode = 3 AND iseffective = 1      same
DSPcon    winprice / 1000 when billed AND iswin=1  winprice / 1000 when billed, iswin = 1, adorderid != 0
DSPcos    adpayment / 1000, as DSPcon              adpayment / 1000, as DSPcon
========  =======================================  ==================================================

Every report is one hash aggregate: Spark sums partial results inside each scan
task and shuffles one row per group and task, so the shuffle is tiny whatever
the log size. Amounts are summed as exact decimals, so a sum does not depend on
the order rows arrive in; NaN and infinite prices count as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.layout import ID_COLUMNS

RULES = ("sql", "core")

COUNT_METRICS = ("origin", "valid", "ad", "joiner", "suc", "shower", "cli")
AMOUNT_METRICS = ("DSPcon", "DSPcos")
METRICS = COUNT_METRICS + AMOUNT_METRICS

# Column order of every report after its keys.
REPORT_COLUMNS = (
    "origin", "valid", "ad", "joiner", "suc", "sucr", "shower", "cli", "clir", "DSPcos", "DSPcon",
)

# Exact type that prices are summed in before the division by 1000.
AMOUNT_DECIMAL = "decimal(28,10)"


def _check(rules: str) -> None:
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, not {rules!r}")


def flag_conditions(rules: str) -> dict[str, Column]:
    """The boolean condition of each count metric and of the spend amounts."""
    _check(rules)
    rm, pn = F.col("requestmode"), F.col("processnode")
    effective = F.col("iseffective") == 1
    billed = effective & (F.col("isbilling") == 1)
    has_order = F.col("adorderid") != 0
    won = F.col("iswin") == 1
    if rules == "sql":
        origin = (rm == 1) & (pn >= 1)
        valid = (rm == 1) & (pn >= 2)
        joiner = billed & (F.col("isbid") == 1)
        suc = billed & has_order
        spend = billed & won
    else:
        origin = (rm == 1) & pn.isin(1, 2, 3)
        valid = (rm == 1) & pn.isin(2, 3)
        joiner = billed
        suc = billed & won & has_order
        spend = billed & won & has_order
    return {
        "origin": origin,
        "valid": valid,
        "ad": (rm == 1) & (pn == 3),
        "joiner": joiner,
        "suc": suc,
        "shower": (rm == 2) & effective,
        "cli": (rm == 3) & effective,
        "spend": spend,
    }


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def flag_columns(rules: str) -> list[Column]:
    """Per-row 0/1 flags and the row's DSPcon and DSPcos amounts."""
    cond = flag_conditions(rules)
    flags = [F.when(cond[m], 1).otherwise(0).alias(m) for m in COUNT_METRICS]
    amounts = [
        F.coalesce(F.when(cond["spend"], _finite(F.col(src)) / 1000), F.lit(0.0)).alias(name)
        for name, src in (("DSPcon", "winprice"), ("DSPcos", "adpayment"))
    ]
    return flags + amounts


def with_funnel_flags(log: DataFrame, rules: str = "sql", keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """One row per log row: ``keep`` columns, then the flags and amounts."""
    return log.select(*[F.col(c) for c in keep], *flag_columns(rules))


def price_totals(cond: Column, price: str) -> tuple[Column, Column]:
    """The exact sum of the prices, and the sum of finite ones too large for the exact type."""
    exact = F.col(price).try_cast(AMOUNT_DECIMAL)
    return F.sum(F.when(cond, exact)), F.sum(F.when(cond & exact.isNull(), _finite(F.col(price))))


def spend(total: Column, oversized: Column) -> Column:
    """The spend in units of sums from :func:`price_totals`: the exact one with its decimal
    point moved, as dividing a double by 1000 could change the last digit."""
    moved = F.when(F.abs(total) >= 1, F.concat(total.cast("string"), F.lit("E-3")).cast("double")).otherwise(total.cast("double") / 1000)
    return F.coalesce(moved, F.lit(0.0)) + F.coalesce(oversized / 1000, F.lit(0.0))


def metric_aggregates(rules: str, suffix: str = "") -> list[Column]:
    """The nine metric sums of a rule set, named ``<metric><suffix>``."""
    cond = flag_conditions(rules)
    counts = [F.sum(F.when(cond[m], 1).otherwise(0)).cast("bigint").alias(m + suffix) for m in COUNT_METRICS]
    amounts = [
        spend(*price_totals(cond["spend"], "winprice")).alias("DSPcon" + suffix),
        spend(*price_totals(cond["spend"], "adpayment")).alias("DSPcos" + suffix),
    ]
    return counts + amounts


def ratio(numerator: str, divisor: str) -> Column:
    """``numerator / divisor`` as a double, null when the divisor is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(divisor).cast("double"))


def report_columns(key_cols: Sequence[str]) -> list[Column]:
    """Keys followed by the report columns, with ``sucr = joiner / suc`` and ``clir = cli / shower``."""
    cols = [F.col(k) for k in key_cols]
    for name in REPORT_COLUMNS:
        if name == "sucr":
            cols.append(ratio("joiner", "suc").alias("sucr"))
        elif name == "clir":
            cols.append(ratio("cli", "shower").alias("clir"))
        else:
            cols.append(F.col(name))
    return cols


_DEVICE_IDS = frozenset(column for column, _ in ID_COLUMNS)


def _key(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name) if name in _DEVICE_IDS else F.col(name)


def funnel(log: DataFrame, keys: Sequence[str | Column], rules: str = "sql") -> DataFrame:
    """Funnel totals per distinct combination of ``keys``, with both ratios.

    ``keys`` are column names or named column expressions evaluated on each row. A
    missing device ID counts as the empty one.
    Groups whose sums are all zero are kept.
    """
    key_cols = [_key(k) if isinstance(k, str) else k for k in keys]
    grouped = log.groupBy(*key_cols).agg(*metric_aggregates(rules))
    key_names = [c for c in grouped.columns if c not in METRICS]
    return grouped.select(*report_columns(key_names))


def with_win_rate(report: DataFrame) -> DataFrame:
    """Adds ``win_rate = suc / joiner``, the reciprocal of the bids-per-win ``sucr``."""
    return report.withColumn("win_rate", ratio("suc", "joiner"))
