"""Column expressions over object keys: feed, file date, delivery day and the
published key of an hourly series.

All of them are plain Catalyst expressions, so they run inside whole-stage
code generation and push down like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lmpflow.schemas import AS_PRODUCT_CURVES, FEED_PREFIXES, ISO

# A date embedded between underscores, as in `dam_spp_20221105_r00.csv`.
UNDERSCORE_DATE = r"_(\d{8})_"
# The fourth dot-separated field, when a dot follows it, as in
# `rpt.00012331.0001010000000002.20220922.160529678.DAYAHEADSPP_csv.zip`.
DOTTED_FIELD = r"^(?:[^.]*\.){3}([^.]*)\."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_of(key: str | Column = "file_key") -> Column:
    """Feed name (`dam`, `as`, `rtm`) from the key's listing prefix, else null."""
    k = _col(key)
    expr = None
    for feed, prefix in FEED_PREFIXES.items():
        cond = k.startswith(prefix)
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    return expr.otherwise(F.lit(None).cast("string"))


def _yyyymmdd(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))


def file_date(key: str | Column = "file_key") -> Column:
    """The posting date written in a key.

    The first `_yyyyMMdd_` match wins; when it is not a real date the result is
    null and the dotted field is not tried. Without such a match the fourth
    dot-separated field is used. Keys with neither give null.
    """
    k = _col(key)
    first = F.regexp_extract(k, UNDERSCORE_DATE, 1)
    dotted = F.regexp_extract(k, DOTTED_FIELD, 1)
    return F.when(first != "", _yyyymmdd(first)).otherwise(_yyyymmdd(dotted))


def delivery_day(key: str | Column = "file_key", day_offset: int = 1) -> Column:
    """Delivery day of a report file: its file date plus `day_offset` days."""
    return F.date_add(file_date(key), day_offset)


def is_readable(key: str | Column = "file_key") -> Column:
    """True for the two report formats, `.csv` and `.zip`, in lower case only."""
    k = _col(key)
    return k.endswith(".csv") | k.endswith(".zip")


def output_key(curve: str | Column, node: str | Column, ts: str | Column = "date") -> Column:
    """Published key `actuals/{curve}/{iso}/{node}/{yyyy}/{node}_{curve}_{yyyyMM}.csv.gz`.

    `curve` is a literal curve name or a column. Year and month come from the
    row's own hour-beginning timestamp.
    """
    c = F.lit(curve) if isinstance(curve, str) else curve
    n = _col(node)
    t = _col(ts)
    yyyy = F.lpad(F.year(t).cast("string"), 4, "0")
    mm = F.lpad(F.month(t).cast("string"), 2, "0")
    return F.concat(
        F.lit("actuals/"), c, F.lit("/"), F.lit(ISO), F.lit("/"), n, F.lit("/"), yyyy, F.lit("/"),
        n, F.lit("_"), c, F.lit("_"), yyyy, mm, F.lit(".csv.gz"),
    )


def key_part(key: str | Column, n: int) -> Column:
    """The n-th `/`-separated part of a key (1-based; negative counts from the end)."""
    return F.split_part(_col(key), F.lit("/"), F.lit(n))


def curve_name(product: str | Column) -> Column:
    """Published curve of an ancillary-service product (`RRS` -> `spin`, ...);
    other product names are returned unchanged."""
    names = F.create_map(*[x for kv in AS_PRODUCT_CURVES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    p = _col(product)
    return F.coalesce(F.try_element_at(names, p), p)
