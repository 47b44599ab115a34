"""The nightly run over all feeds: take in what has come, publish it, log it.

A file is pending while it is a day's chosen file and not in the ingest log. The
log is written last, so a run that stops earlier is repeated by the next one.
Publishing the same rows twice changes nothing, and files that a stopped run had
committed are put in place first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.functions.clock import report_date
from lmpflow.operators.choice import chosen_files
from lmpflow.operators.feeds import rtm_hourly
from lmpflow.operators.merge import PUBLISHED_COLUMNS, series_rows
from lmpflow.operators.validate import quarantine
from lmpflow.plans.publish import as_new_rows, dam_new_rows, publish
from lmpflow.session import settled
from lmpflow.sources.objects import path_exists

LOG = "file_key string, feed string, run_id long, published_at timestamp"


@dataclass
class NightlyState:
    """Where a market's nightly runs keep their log and reports.

    `log` has the ingested files, `quarantine/<feed>` the rows whose date, hour or
    flag did not parse, and `files_without_rows` the pending files that gave none.
    """

    spark: SparkSession
    root: str

    def log(self) -> DataFrame:
        path = f"{self.root}/log"
        return self.spark.read.schema(LOG).parquet(path) if path_exists(path) else self.spark.createDataFrame([], LOG)

    def append_log(self, entries: DataFrame) -> None:
        entries.select("file_key", "feed", "run_id", "published_at").write.mode("append").parquet(f"{self.root}/log")


def rtm_pending_rows(rtm_raw: DataFrame, chosen: DataFrame, pending: DataFrame) -> DataFrame:
    """Hours priced in a pending file, with their mean over all chosen files.

    Only rows dated on the days of those hours are averaged, so the work follows
    the pending files, not the history.
    """
    named = rtm_hourly(rtm_raw.join(pending.select("file_key"), "file_key", "left_semi")).select("node", "date", "repeated_hour_flag")
    asked = settled(named, "pending-hours")
    days = asked.select(F.to_date("date").alias("day")).distinct()
    rows = rtm_raw.join(chosen.select("file_key"), "file_key", "left_semi").join(days, report_date("DeliveryDate") == F.col("day"), "left_semi")
    return series_rows(rtm_hourly(rows).join(asked, ["node", "date", "repeated_hour_flag"], "left_semi"), "rtm", "node", "rtm")


def nightly_run(spark: SparkSession, listing: DataFrame, raws: dict[str, DataFrame], published_root: str, state: NightlyState) -> DataFrame:
    """Merge all pending files into the published ones and log them.

    Returns every row of every file that was touched; none if nothing was pending.
    """
    chosen = settled(chosen_files(listing), "chosen-files")
    pending = settled(chosen.join(state.log().select("file_key"), "file_key", "left_anti"), "pending-files")
    if pending.isEmpty():
        return spark.createDataFrame([], "output_key string, line_no int, date timestamp_ntz, price double, repeated_hour_flag int")
    run = (state.log().agg(F.max("run_id")).first()[0] or 0) + 1
    new = dam_new_rows(pending, raws["dam"]).unionByName(as_new_rows(pending, raws["as"]))
    new = new.unionByName(rtm_pending_rows(raws["rtm"], chosen.where("feed = 'rtm'"), pending.where("feed = 'rtm'")))

    found = []
    for feed, raw in raws.items():
        own = raw.join(pending.select("file_key"), "file_key", "left_semi")
        quarantine(own, feed).write.mode("overwrite").parquet(f"{state.root}/quarantine/{feed}/run={run}")
        found.append(own.select("file_key"))
    with_rows = found[0].union(found[1]).union(found[2]).distinct()
    pending.join(with_rows, "file_key", "left_anti").write.mode("overwrite").parquet(f"{state.root}/files_without_rows/run={run}")

    published = publish(spark, new, published_root)
    state.append_log(pending.select("file_key", "feed", F.lit(run).cast("long").alias("run_id"), F.current_timestamp().alias("published_at")))
    return published.select(*PUBLISHED_COLUMNS)
