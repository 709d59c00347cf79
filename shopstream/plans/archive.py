"""Archiving the live store: snapshots, the size gate and the hot/cold move.

Nothing here deletes from the live store table it reads. A move writes the
cold documents, verifies them and commits by a manifest; readers and later
moves count a document as moved from then on, never before.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import oracle
from shopstream.functions.orders import ORDER_FIELDS, null_nan_money, parse_order_columns
from shopstream.operators.archive import MIB, dated_documents, day_tiers, table_size
from shopstream.plans.io import path_exists, written


MANIFEST_SCHEMA = "archive_id string, archived_at timestamp, record_count bigint, min_ts timestamp, max_ts timestamp"
MOVED_SCHEMA = "doc_id string, order_id string, day date, archive_id string"
#: Files into which the documents of one day are spread.
FILES_PER_DAY = 16


def archive_name(archive_time: datetime | None = None) -> str:
    when = archive_time or datetime.now(timezone.utc)
    if when.tzinfo is not None:
        when = when.astimezone(timezone.utc)
    return f"archive_{when.strftime('%Y%m%d%H%M%S')}"


def _write_snapshot(store: DataFrame, path: str) -> int:
    """Write every document (without doc_id) as one JSON object per line."""
    obs = Observation("archive_snapshot")
    # raw line breaks in JSON are white space between its parts
    docs = store.select(F.translate("doc", "\r\n", "  ").alias("doc")).observe(obs, F.count(F.lit(1)).alias("n"))
    docs.write.mode("errorifexists").text(path)
    return int(obs.get["n"])


def archive_snapshot(store: DataFrame, out_root: str, archive_time: datetime | None = None) -> DataFrame:
    """Copy every document to ``<out_root>/archive_<yyyyMMddHHmmss>``; delete nothing.

    Empty input writes nothing and reports a null name.
    """
    spark = store.sparkSession
    if store.isEmpty():
        return spark.createDataFrame([(None, 0)], "name string, record_count bigint")
    name = archive_name(archive_time)
    n = _write_snapshot(store, f"{out_root.rstrip('/')}/{name}")
    return spark.createDataFrame([(name, n)], "name string, record_count bigint")


def archive_if_oversize(
    store: DataFrame, out_root: str, threshold_mib: float = 300.0, archive_time: datetime | None = None
) -> DataFrame:
    """Snapshot the store only when its size is strictly above ``threshold_mib``."""
    spark = store.sparkSession
    size = table_size(store).first()
    size_mib = float(size["size_mib"])
    archived, count = False, 0
    if size["documents"] > 0 and size_mib > threshold_mib:
        name = archive_name(archive_time)
        count = _write_snapshot(store, f"{out_root.rstrip('/')}/{name}")
        archived = True
    return spark.createDataFrame(
        [(size_mib, archived, count)], "size_mib double, archived boolean, record_count bigint"
    )


def archive_partitioned(
    store: DataFrame, out_root: str, threshold_mib: float = 300.0, archive_time: datetime | None = None
) -> DataFrame:
    """Move older days into a cold archive partitioned by day; keep the hot store under the threshold.

    Layout under ``out_root``:
    ``cold/archive_id=<id>/day=<d>/`` JSON lines (one document each),
    ``moved/archive_id=<id>/`` which documents these are,
    ``manifests/<id>/`` the manifest row.

    The manifest commits a move: from then on the moved documents are no part of the
    hot store (:func:`hot_documents`), never before. Only they are written, and the rest of
    the store stays where it is. Documents of earlier committed moves are left out
    of later ones, so the job can run again at any time, also after a stop between
    two steps and on a store that still holds what was moved. Returns the tier of
    every document, those moved earlier included.
    """
    spark = store.sparkSession
    root = out_root.rstrip("/")
    archive_id = f"{archive_name(archive_time)[len('archive_'):]}-{uuid.uuid4().hex[:8]}"
    earlier = moved_documents(spark, root)
    left = _not_moved(dated_documents(store), earlier)
    # 1. one narrow row per document, and a tier for each day, which all later steps go by
    listed = written(left.select("doc_id", "order_id", "event_time", "day", F.octet_length("doc").alias("bytes")), "archive-documents")
    tiers = written(day_tiers(listed, threshold_mib).withColumnRenamed("day", "_day"), "archive-days")
    same_day = F.col("day").eqNullSafe(F.col("_day"))
    assigned = listed.join(tiers, same_day)
    cold = assigned.filter(F.col("tier") == "cold")
    found = cold.agg(F.count("*").alias("n"), F.min("event_time").alias("min_ts"), F.max("event_time").alias("max_ts")).first()

    # 2. write the cold documents, one per line, and verify their count
    if found["n"]:
        cold_path = f"{root}/cold/archive_id={archive_id}"
        lines = left.join(tiers.filter("tier = 'cold'"), same_day, "left_semi").select(F.translate("doc", "\r\n", "  ").alias("doc"), "day")
        # a day's documents come from a few tasks, however large the day is
        dealt = lines.repartition("day", F.pmod(F.xxhash64("doc"), F.lit(FILES_PER_DAY)))
        dealt.write.mode("errorifexists").partitionBy("day").text(cold_path)
        read_back = spark.read.text(cold_path).count()
        if read_back != found["n"]:
            raise RuntimeError(f"archive {archive_id}: {found['n']} documents to move, read back {read_back}")
        cold.select("doc_id", "order_id", "day").write.mode("errorifexists").parquet(f"{root}/moved/archive_id={archive_id}")
    # 3. manifest, only after the verified write
    _commit(spark, root, (archive_id, datetime.now(timezone.utc), found["n"], found["min_ts"], found["max_ts"]))
    result = assigned.select("doc_id", "order_id", "day", "tier")
    return result if earlier is None else result.unionByName(earlier.select("doc_id", "order_id", "day", F.lit("cold").alias("tier")))


def _commit(spark: SparkSession, root: str, manifest: tuple) -> None:
    row = spark.createDataFrame([manifest], MANIFEST_SCHEMA)
    row.coalesce(1).write.mode("errorifexists").json(f"{root}/manifests/{manifest[0]}")


def manifests(spark: SparkSession, out_root: str) -> DataFrame | None:
    """One row per committed move that archived anything; None when there is none."""
    root = out_root.rstrip("/")
    if not path_exists(spark, f"{root}/manifests"):
        return None
    found = spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/manifests/*").filter("record_count > 0")
    return None if found.isEmpty() else found


def moved_documents(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The documents that committed moves took out of the hot store."""
    committed = manifests(spark, out_root)
    if committed is None:
        return None
    return spark.read.schema(MOVED_SCHEMA).parquet(f"{out_root.rstrip('/')}/moved").join(committed, "archive_id", "left_semi")


def _not_moved(dated: DataFrame, moved: DataFrame | None) -> DataFrame:
    """Documents that no move took. A repeated id is told apart by its day, which moves as a whole."""
    if moved is None:
        return dated
    taken = moved.select(F.col("doc_id").alias("_id"), F.col("day").alias("_day"))
    return dated.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("day").eqNullSafe(F.col("_day")), "left_anti")


def hot_documents(store: DataFrame, out_root: str) -> DataFrame:
    """The hot store: documents of ``store`` that no committed move took, with their day and order."""
    return _not_moved(dated_documents(store), moved_documents(store.sparkSession, out_root))


def hot_and_cold(store: DataFrame, out_root: str) -> DataFrame:
    """Every document once: those of the store that no committed move took, and the cold archives.

    Returns ``doc``, ``tier`` and ``day``. A filter on ``day`` reads only the cold
    folders of these days. A move that stopped before its manifest does not count.
    """
    spark = store.sparkSession
    committed = manifests(spark, out_root)
    hot = hot_documents(store, out_root).select("doc", F.lit("hot").alias("tier"), "day")
    if committed is None:
        return hot
    cold = spark.read.text(f"{out_root.rstrip('/')}/cold").join(committed, "archive_id", "left_semi")
    return hot.unionByName(cold.select(F.col("value").alias("doc"), F.lit("cold").alias("tier"), F.col("day").cast("date").alias("day")))


def orders_between(store: DataFrame, out_root: str, first_day: date, last_day: date) -> DataFrame:
    """Orders of the days from ``first_day`` to ``last_day``, wherever they are stored now.

    One row per document, with its ``day`` and typed fields. Only the archived
    folders of these days are read.
    """
    wanted = hot_and_cold(store, out_root).filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return null_nan_money(parse_order_columns(wanted, "doc", ["day"]))


# Reference SQL (DuckDB, raw tables as views) for the default 300 MiB threshold.
_DEFAULT_BYTES = 300 * MIB
SIZE_GATE_SQL = f"""WITH s AS (SELECT count(*) AS n, coalesce(sum(octet_length(encode(doc))), 0) AS b FROM live_store)
SELECT b / 1048576.0 AS size_mib, n > 0 AND b > {_DEFAULT_BYTES} AS archived,
  CAST(CASE WHEN n > 0 AND b > {_DEFAULT_BYTES} THEN n ELSE 0 END AS BIGINT) AS record_count FROM s"""
DOCUMENT_TIERS_SQL = f"""WITH {oracle.STORE},
d AS (SELECT doc_id, order_id, coalesce(CAST({oracle.event_time('order_timestamp')} AS DATE), CAST(inserted_at AS DATE))
        AS day, octet_length(encode(raw)) AS b FROM store_orders),
g AS (SELECT day, sum(b) AS bytes FROM d GROUP BY day),
r AS (SELECT day, sum(bytes) OVER (ORDER BY day DESC) AS running, row_number() OVER (ORDER BY day DESC) AS k FROM g)
SELECT d.doc_id, d.order_id, d.day,
  CASE WHEN r.k = 1 OR r.running <= {_DEFAULT_BYTES} THEN 'hot' ELSE 'cold' END AS tier
FROM d JOIN r USING (day)"""

# Reference SQL for the first week of March 2026, whatever has been archived.
ORDERS_BETWEEN_SQL = f"""WITH {oracle.STORE},
d AS (SELECT *, coalesce(CAST({oracle.event_time('order_timestamp')} AS DATE), CAST(inserted_at AS DATE)) AS day FROM store_orders)
SELECT day, {', '.join(ORDER_FIELDS)} FROM d WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'"""
