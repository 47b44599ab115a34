"""The three feed transforms: raw report rows to hourly prices.

* `dam_hourly`: day-ahead rows, one output row per usable input row.
* `rtm_hourly`: real-time 15-minute intervals averaged per node and hour.
* `as_hourly`: ancillary-service products pivoted to one row per hour, keeping
  only hours that price every product of their completeness scope.

Each is a narrow projection or a single aggregation, so Catalyst fuses the
parsing into the scan stage and the aggregation runs partial-then-final: a hot
node only grows the map-side partial aggregates, never one reducer's input.
Rows with a malformed date, hour or flag never reach the output; see
`lmpflow.operators.validate.quarantine` for the reject table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lmpflow.functions.clock import flag_code, hour_start
from lmpflow.functions.prices import exact_mean
from lmpflow.operators.validate import key_fields_ok, with_checks
from lmpflow.schemas import AS_CURVES, AS_PRODUCT_CURVES


def _clean(price: str):
    """NaN is a missing price, exactly like null."""
    p = F.col(price)
    return F.when(~F.isnan(p), p)


def dam_hourly(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Day-ahead rows to `date, node, dam, repeated_hour_flag`.

    A row survives when its date, hour ending, node, price and flag are all
    present and parse; repeated rows stay repeated. `keep` names extra input
    columns carried through in front (such as `delivery_day`).
    """
    checked = with_checks(raw, "dam")
    return checked.where(F.col("_reason").isNull()).select(
        *keep,
        hour_start(F.col("_day"), F.col("_hour")).alias("date"),
        F.col("SettlementPoint").alias("node"),
        F.col("SettlementPointPrice").alias("dam"),
        flag_code("DSTFlag").alias("repeated_hour_flag"),
    )


def rtm_hourly(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Real-time intervals to `node, repeated_hour_flag, rtm, date`.

    Groups are (node, flag, delivery date, delivery hour); the interval number
    is ignored, so incomplete hours are kept. The mean skips null and NaN
    prices and counts repeated rows each time; a group without any price gives
    no row. The mean is exact and order-independent (see
    `lmpflow.functions.prices`). `keep` names extra grouping columns carried
    in front.
    """
    checked = with_checks(raw, "rtm").where(
        key_fields_ok() & F.col("SettlementPointName").isNotNull()
    )
    keyed = checked.select(
        *keep,
        F.col("SettlementPointName").alias("node"),
        hour_start(F.col("_day"), F.col("_hour")).alias("date"),
        flag_code("DSTFlag").alias("repeated_hour_flag"),
        _clean("SettlementPointPrice").alias("_price"),
    )
    # Grouping on projected columns keeps the output hash-partitioned by
    # (node, date, repeated_hour_flag), so a later join or aggregate on those
    # keys reuses the partitioning instead of shuffling again.
    hourly = keyed.groupBy(*keep, "node", "date", "repeated_hour_flag").agg(
        exact_mean(F.col("_price")).alias("rtm")
    )
    return hourly.where(F.col("rtm").isNotNull()).select(
        *keep, "node", "repeated_hour_flag", "rtm", "date"
    )


def as_hour_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per (keep, date, flag): the mean price of each published product and
    the set of all products priced in that hour (`priced`)."""
    checked = with_checks(raw, "as").where(
        key_fields_ok() & F.col("AncillaryType").isNotNull()
    )
    keyed = checked.select(
        *keep,
        hour_start(F.col("_day"), F.col("_hour")).alias("date"),
        flag_code("DSTFlag").alias("repeated_hour_flag"),
        "AncillaryType",
        _clean("MCPC").alias("_price"),
    )
    price = F.col("_price")
    means = [
        exact_mean(F.when(F.col("AncillaryType") == product, price)).alias(curve)
        for product, curve in AS_PRODUCT_CURVES.items()
    ]
    return keyed.groupBy(*keep, "date", "repeated_hour_flag").agg(
        *means,
        F.collect_set(F.when(price.isNotNull(), F.col("AncillaryType"))).alias("priced"),
    )


def as_hourly(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Ancillary-service rows to `date, repeated_hour_flag, regup, regdown, spin, nonspin`.

    Per (date, flag) each product's price is the mean of its non-null prices.
    The completeness scope is the hour's calendar day by default, or the given
    `scope` columns (for instance the report file's delivery day): an hour is
    kept only when it prices every product priced anywhere in its scope,
    including products that are never published. A curve absent from the
    whole scope is null. `scope` columns are carried in front of the output.

    The per-hour table holds one row per hour, so the window over a scope is a
    few dozen rows whatever the size of the raw input.
    """
    scope = list(scope)
    hours = as_hour_products(raw, keep=scope)
    part = [F.col(c) for c in scope] if scope else [F.to_date("date")]
    w = Window.partitionBy(*part)
    in_scope = F.size(F.array_distinct(F.flatten(F.collect_list("priced").over(w))))
    kept = hours.withColumn("_scope_products", in_scope).where(
        (F.size("priced") > 0) & (F.size("priced") == F.col("_scope_products"))
    )
    return kept.select(*scope, "date", "repeated_hour_flag", *AS_CURVES)
