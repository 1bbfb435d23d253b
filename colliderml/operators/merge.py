"""A keyed table that takes upserts where the latest version of a key wins.

Layout under the table folder:
  data/v<N>-<id>/bucket=<b>/part-*.parquet   rows whose key hashes to bucket b, written by version N
  _versions/v<N>.json                        manifest: which version folder holds each bucket, applied batch ids

An upsert reads only the buckets its batch touches, merges them with the
batch (latest ``order`` value per key wins; rows equal in key and order are
identical), writes those buckets as a new version and then publishes a new
manifest. Readers follow the latest manifest, so they never see a half-written
version. Re-applying a batch id is a no-op, and because the merge keeps the
latest version per key, the result does not depend on how deliveries are
batched or ordered.

Choose ``num_buckets`` so a bucket stays a modest share of the table; the
write uses a rebalance hint, so adaptive execution splits a large bucket over
several writers and packs small ones together.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colliderml.operators.events import current_rows
from colliderml.sources import storage


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: str = "event_id", order: str = "ingested_at",
                 num_buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        self.num_buckets = num_buckets

    # manifests -----------------------------------------------------------------
    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/v{version:08d}.json"

    def latest_version(self) -> int:
        files = storage.list_files(self.spark, f"{self.path}/_versions", suffix=".json")
        versions = [int(f.rsplit("/v", 1)[1].split(".")[0]) for f in files]
        return max(versions, default=0)

    def manifest(self, version: int | None = None) -> dict:
        version = self.latest_version() if version is None else version
        if version == 0:
            return {"version": 0, "buckets": {}, "batches": [], "schema": None}
        return json.loads(storage.read_marker(self.spark, self._manifest_path(version)))

    def _publish(self, manifest: dict) -> None:
        final = self._manifest_path(manifest["version"])
        tmp = f"{self.path}/_versions/.tmp-{uuid.uuid4().hex}"
        storage.write_marker(self.spark, tmp, json.dumps(manifest))
        storage.rename(self.spark, tmp, final)

    # reads ---------------------------------------------------------------------
    def _bucket_paths(self, manifest: dict, buckets=None) -> list[str]:
        chosen = manifest["buckets"] if buckets is None else {b: manifest["buckets"][b] for b in buckets
                                                               if b in manifest["buckets"]}
        return [f"{self.path}/data/{v}/bucket={b}" for b, v in sorted(chosen.items())]

    def read(self) -> DataFrame:
        """The current table: one row per key."""
        m = self.manifest()
        if m["schema"] is None:
            raise ValueError(f"{self.path} has no committed version yet")
        schema = StructType.fromJson(json.loads(m["schema"]))
        paths = self._bucket_paths(m)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def applied(self, batch_id: str) -> bool:
        return batch_id in self.manifest()["batches"]

    # writes --------------------------------------------------------------------
    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.num_buckets)).cast("int")

    def upsert(self, batch: DataFrame, batch_id: str) -> int:
        """Merge a batch of rows into the table; returns the version holding the result."""
        m = self.manifest()
        if batch_id in m["batches"]:
            return m["version"]
        if m["schema"] is not None:
            schema = StructType.fromJson(json.loads(m["schema"]))
            batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        with_bucket = batch.withColumn("_bucket", self.bucket_of())
        touched = sorted(str(r[0]) for r in with_bucket.select("_bucket").distinct().collect())
        version = m["version"] + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        rows = batch
        existing = self._bucket_paths(m, touched)
        if existing:
            rows = self.spark.read.schema(batch.schema).parquet(*existing).unionByName(batch)
        merged = current_rows(rows, self.key, self.order).withColumn("bucket", self.bucket_of())
        if touched:
            (
                merged.hint("rebalance", "bucket")
                .write.partitionBy("bucket")
                .parquet(f"{self.path}/data/{folder}")
            )
        buckets = dict(m["buckets"])
        for b in touched:
            buckets[b] = folder
        self._publish({
            "version": version,
            "buckets": buckets,
            "batches": [*m["batches"], batch_id],
            "schema": json.dumps(batch.schema.jsonValue()),
        })
        return version
