"""Landed API pages: classify fetches, decide paging, unwrap ticket records.

A sync run asks the API for pages 0, 1, 2, ... and stops at the first page
with no tickets. Pages are landed as rows `(fetch_id, sync_id, page, ...,
http_status, body)`; a page can be fetched more than once (the highest
fetch_id counts) and a landed row can be repeated (same fetch_id).

Each body is parsed once, to a VARIANT, on the executors. Decisions about
pages and runs (which fetch counts, where a run ends, whether it broke) are
taken on small per-fetch metadata rows, so bodies and records never need to be
shuffled to find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.functions.literals import parse_json_object_steps, variant_text
from helpdesk_lake.functions.numbers import coerce_integer

GOOD = "good"
EMPTY = "empty"
# Reasons a fetch is failing.
STATUS = "status"
UNPARSABLE = "unparsable"
BAD_DATA = "bad_data"
ABSENT = "absent"


def classify_fetches(pages: DataFrame) -> DataFrame:
    """Add `page_class`, `n_records` and `data` (ARRAY<VARIANT>) to every landed row.

    good: status 200 and a non-empty `data` array; empty: status 200 and
    `data` missing, null or []; otherwise the failing reason: `status`,
    `unparsable` (not exactly one JSON object) or `bad_data` (data not an array).

    Each step reads the previous step's named columns, so the optimizer keeps
    one parse per body instead of inlining it into every use.
    """
    parsed = pages.withColumns(parse_json_object_steps(F.col("body")))
    located = parsed.withColumns({
        "_data_value": F.try_variant_get(F.col("_object"), "$[0].data", "variant"),
        "_data": F.try_variant_get(F.col("_object"), "$[0].data", "array<variant>"),
    })
    page_class = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(STATUS))
        .when(F.col("_object").isNull(), F.lit(UNPARSABLE))
        .when(F.col("_data_value").isNull() | F.is_variant_null(F.col("_data_value")), F.lit(EMPTY))
        .when(F.col("_data").isNull(), F.lit(BAD_DATA))
        .when(F.size("_data") == 0, F.lit(EMPTY))
        .otherwise(F.lit(GOOD))
    )
    classified = located.withColumn("page_class", page_class)
    return (
        classified.withColumns({
            "data": F.when(F.col("page_class") == GOOD, F.col("_data")),
            "n_records": F.when(F.col("page_class") == GOOD, F.size("_data")).otherwise(F.lit(0)).cast("bigint"),
        })
        .drop("_trimmed", "_wrapped", "_object", "_data_value", "_data")
    )


def fetch_meta(classified: DataFrame) -> DataFrame:
    """One small row per distinct fetch: ids, status, request and class."""
    return (
        classified.select(
            "fetch_id", "sync_id", "page", "request_query", "http_status",
            "landed_at", "page_class", "n_records",
        )
        .dropDuplicates(["fetch_id"])
    )


def page_meta(fetches: DataFrame) -> DataFrame:
    """One row per (sync_id, page): the fetch that counts (highest fetch_id)."""
    chosen = F.max_by(
        F.struct("fetch_id", "page_class", "n_records", "request_query", "http_status"),
        F.col("fetch_id"),
    )
    return (
        fetches.groupBy("sync_id", "page").agg(chosen.alias("c"))
        .select("sync_id", "page", "c.*")
    )


def run_paging(pages_meta: DataFrame) -> DataFrame:
    """Paging outcome per run.

    `stop_page` is the lowest page that is not good (empty, failing or
    absent). The run is complete when that page is empty; `pages_read` is
    the number of good pages before it and `records` their record count.
    """
    good = pages_meta.where(F.col("page_class") == GOOD).select("sync_id", "page")
    present = pages_meta.select("sync_id", (F.col("page") - 1).alias("page"))
    # A good page whose successor is absent leaves a gap right after it.
    gap_after = good.join(present, ["sync_id", "page"], "left_anti").select(
        "sync_id", (F.col("page") + 1).alias("candidate")
    )
    not_good = pages_meta.where(F.col("page_class") != GOOD).select(
        "sync_id", F.col("page").alias("candidate")
    )
    page_zero = pages_meta.groupBy("sync_id").agg(
        F.when(F.min(F.when(F.col("page") == 0, F.col("page_class"))).isNull(), F.lit(0))
        .alias("candidate")
    )
    stops = (
        not_good.unionByName(gap_after).unionByName(page_zero)
        .where(F.col("candidate").isNotNull())
        .groupBy("sync_id").agg(F.min("candidate").alias("stop_page"))
    )
    # Every run has a stop (a gap after its last good page at the latest), and
    # every page before the stop is good, so one pass gives the counts and
    # the class of the stop page.
    per_run = (
        pages_meta.join(stops, "sync_id")
        .groupBy("sync_id")
        .agg(
            F.first("stop_page").alias("stop_page"),
            F.sum(F.when(F.col("page") < F.col("stop_page"), F.col("n_records"))).alias("records"),
            F.max(F.when(F.col("page") == F.col("stop_page"), F.col("page_class"))).alias("stop_class"),
        )
    )
    stop_class = F.coalesce("stop_class", F.lit(ABSENT))
    return per_run.select(
        "sync_id",
        F.col("stop_page").cast("int").alias("stop_page"),
        stop_class.alias("stop_class"),
        (stop_class == EMPTY).alias("complete"),
        F.col("stop_page").cast("int").alias("pages_read"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def scan_fetches(pages_meta: DataFrame, paging: DataFrame, partial: bool = False) -> DataFrame:
    """Fetch ids whose records a scan returns, with the run's completeness.

    A complete run keeps its pages before the first empty page; a broken run
    keeps nothing, or in partial mode the good pages before where it broke.
    """
    keep = F.col("complete") | F.lit(partial)
    return (
        pages_meta.join(paging.select("sync_id", "stop_page", "complete"), "sync_id")
        .where(keep & (F.col("page") < F.col("stop_page")) & (F.col("page_class") == GOOD))
        .select("fetch_id", F.col("complete").alias("run_complete"))
    )


def explode_records(classified: DataFrame) -> DataFrame:
    """One row per element of each good fetch's data array (copies of a fetch repeat).

    `data` is NULL for every other fetch. The outer explode plus a filter on
    its output keeps the optimizer from inferring a filter on `data` and
    pushing it under the parse, which would repeat the parse per reference.
    """
    return (
        classified.select("fetch_id", "sync_id", "page",
                          F.posexplode_outer("data").alias("pos", "record"))
        .where(F.col("pos").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )


def record_id_text(record: Column) -> Column:
    """The record's id as text: a string's content or a number's literal."""
    return variant_text(record, "$.id")


def record_keys(record: Column) -> Column:
    """Top-level keys of a record object (NULL for a non-object element)."""
    return F.map_keys(F.try_variant_get(record, "$", "map<string,variant>"))


def object_keys(record: Column, parent: str) -> Column:
    """Keys inside one nested object of a record (NULL when it is not an object)."""
    return F.map_keys(F.try_variant_get(record, f"$.{parent}", "map<string,variant>"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before costly per-row work.

    A few large rows (page bodies) in one small file are read as one or two
    partitions; a round-robin repartition then lets every core parse. Inputs
    that already have enough partitions (any large scan) are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class PageScan:
    """Paged scan over landed pages, parsed once and shared by its outputs."""

    def __init__(self, pages: DataFrame, partial: bool = False):
        self.partial = partial
        self.classified = classify_fetches(spread(pages))
        self.refresh()

    def refresh(self) -> None:
        """Derive the metadata frames again, e.g. after materializing `classified`."""
        self.fetches = fetch_meta(self.classified)
        self.pages = page_meta(self.fetches)
        self.paging = run_paging(self.pages)

    def records(self) -> DataFrame:
        """Records of the scanned pages with `run_complete`; fetch copies repeat."""
        kept = scan_fetches(self.pages, self.paging, self.partial)
        return explode_records(self.classified).join(kept, "fetch_id")

    def runs_with_request(self) -> DataFrame:
        """Per run, the request query of its page 0 (NULL when page 0 is absent)."""
        return self.pages.groupBy("sync_id").agg(
            F.min(F.when(F.col("page") == 0, F.col("request_query"))).alias("request_query")
        )


def scan_rows(records: DataFrame) -> DataFrame:
    """The narrow scan result: one row per (sync_id, page, pos)."""
    return (
        records.withColumn("id_raw", record_id_text(F.col("record")))
        .select("sync_id", "page", "pos", coerce_integer("id_raw").alias("id_chamado"), "id_raw", "run_complete")
        .dropDuplicates(["sync_id", "page", "pos"])
    )


def page_failures(classified: DataFrame) -> DataFrame:
    """Distinct fetches that are neither good nor empty, with the reason."""
    return (
        classified.select(
            "fetch_id", "sync_id", "page", "http_status",
            F.col("page_class").alias("reason"),
        )
        .dropDuplicates(["fetch_id"])
        .where(~F.col("reason").isin(GOOD, EMPTY))
    )


def envelope_records(classified: DataFrame) -> DataFrame:
    """Every element of every good fetch, whatever its run or page number."""
    return (
        explode_records(classified).withColumn("id_raw", record_id_text(F.col("record")))
        .select("fetch_id", "sync_id", "page", "pos", coerce_integer("id_raw").alias("id_chamado"), "id_raw")
        .dropDuplicates(["fetch_id", "pos"])
    )
