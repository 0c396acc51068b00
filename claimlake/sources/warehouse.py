"""The warehouse: catalog tables in one database, with safe, rerunnable write modes.

Tables are Parquet, declared once with explicit types. Writes bind by
position, so every write selects the target's columns in the target's order.
When a job reads and rewrites the same table, its new contents are first cut
from their lineage with a reliable checkpoint in the cluster's shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of every warehouse table, partition columns last.
TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "stg_claims": (
        "claim_id STRING, patient_id STRING, provider_id STRING, diagnosis_code STRING, procedure_code STRING, "
        "amount DOUBLE, claim_status STRING, load_date DATE, service_date DATE",
        ("service_date",),
    ),
    "stg_members": (
        "member_id STRING, first_name STRING, last_name STRING, date_of_birth DATE, gender STRING, "
        "address STRING, city STRING, state STRING, zip_code STRING, phone STRING, email STRING, "
        "plan_type STRING, status STRING, load_date DATE, enrollment_date DATE",
        ("enrollment_date",),
    ),
    "stg_providers": (
        "provider_id STRING, npi STRING, provider_name STRING, specialty STRING, provider_type STRING, "
        "address STRING, city STRING, state STRING, zip_code STRING, phone STRING, email STRING, "
        "network_status STRING, load_date DATE, credential_date DATE",
        ("credential_date",),
    ),
    "curated_claims_fact": (
        "claim_id STRING, member_id STRING, provider_id STRING, diagnosis_code STRING, procedure_code STRING, "
        "claim_amount DOUBLE, claim_status STRING, service_date DATE, member_age_at_service INT, "
        "member_plan_type STRING, provider_specialty STRING, provider_network_status STRING, "
        "days_to_process INT, load_timestamp TIMESTAMP_NTZ, service_year INT, service_month INT",
        ("service_year", "service_month"),
    ),
    "curated_dim_members": (
        "member_id STRING, full_name STRING, date_of_birth DATE, age INT, gender STRING, full_address STRING, "
        "city STRING, state STRING, zip_code STRING, contact_phone STRING, contact_email STRING, "
        "plan_type STRING, enrollment_date DATE, status STRING, is_active BOOLEAN, load_timestamp TIMESTAMP_NTZ",
        (),
    ),
    "curated_dim_providers": (
        "provider_id STRING, npi STRING, provider_name STRING, specialty STRING, provider_type STRING, "
        "full_address STRING, city STRING, state STRING, zip_code STRING, contact_phone STRING, "
        "contact_email STRING, network_status STRING, is_in_network BOOLEAN, credential_date DATE, "
        "years_credentialed INT, load_timestamp TIMESTAMP_NTZ",
        (),
    ),
    "curated_claims_summary": (
        "summary_date DATE, total_claims INT, total_amount DOUBLE, avg_claim_amount DOUBLE, approved_claims INT, "
        "pending_claims INT, unique_members INT, unique_providers INT, top_diagnosis_code STRING, "
        "top_procedure_code STRING, load_timestamp TIMESTAMP_NTZ, summary_year INT, summary_month INT",
        ("summary_year", "summary_month"),
    ),
    "etl_metadata": ("job_name STRING, last_processed_date DATE", ()),
}


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``, for checkpoints and job tables.

    Only a local session without that setting gets a folder of its own, the
    way tests run; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimlake-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared folder and return a DataFrame reading it back."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


# During a partitioned write, adaptive execution may merge the rebalance
# shuffle only down to partitions of this size. Large inputs are still cut at
# the advisory partition size; small ones keep several writer tasks instead of
# one task writing every partition folder alone.
WRITE_MIN_PARTITION_SIZE = "16k"


@contextmanager
def _write_settings(spark: SparkSession, overwrite_mode: str, partitioned: bool):
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", overwrite_mode):
        if not partitioned:
            yield
            return
        with session_setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", WRITE_MIN_PARTITION_SIZE):
            yield


def _null_safe_on(left: DataFrame, right: DataFrame, columns: Sequence[str]):
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _partition_filter(columns: Sequence[str], values) -> F.Column:
    """Rows whose partition values are among ``values`` (a superset when several columns)."""
    cond = None
    for i, c in enumerate(columns):
        seen = {row[i] for row in values}
        known = [v for v in seen if v is not None]
        term = F.col(c).isin(known) if known else F.lit(False)
        if None in seen:
            term = term | F.col(c).isNull()
        cond = term if cond is None else cond & term
    return cond


class Warehouse:
    """One database of warehouse tables at a known location."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.tables = dict(TABLES)

    @classmethod
    def create(cls, spark: SparkSession, database: str | None = None, location: str | None = None) -> Warehouse:
        """A warehouse with all tables declared; by default a fresh database in the shared folder."""
        database = database or f"claims_{uuid.uuid4().hex[:12]}"
        location = location or f"{shared_folder(spark)}/warehouses/{database}"
        wh = cls(spark, database, location)
        wh.setup()
        return wh

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def setup(self) -> None:
        """Create the database and every table if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        for table in self.tables:
            self._create(table)

    def _create(self, table: str) -> None:
        columns, partitions = self.tables[table]
        part = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet{part}")

    def declare(self, table: str, columns: str, partitions: Sequence[str] = ()) -> None:
        """Add a table of this warehouse (columns as DDL, partition columns last) and create it."""
        self.tables[table] = (columns, tuple(partitions))
        self._create(table)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.table(table).columns

    def partitions(self, table: str) -> tuple[str, ...]:
        return self.tables[table][1]

    def _shaped(self, table: str, df: DataFrame) -> DataFrame:
        shaped = df.select(*self.columns(table))
        parts = self.partitions(table)
        # Cluster rows by partition before writing, so each partition gets few
        # files; the rebalance hint lets adaptive execution split hot partitions.
        return shaped.hint("rebalance", *parts) if parts else shaped

    def replace_all(self, table: str, df: DataFrame) -> None:
        """Replace every row of ``table`` with ``df``."""
        # The settings are read from the writing DataFrame's session, which
        # differs from the warehouse's inside a streaming micro-batch.
        with _write_settings(df.sparkSession, "static", bool(self.partitions(table))):
            self._shaped(table, df).write.insertInto(self.name(table), overwrite=True)

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Replace only the partitions that ``df`` has rows for; others stay untouched."""
        with _write_settings(df.sparkSession, "dynamic", bool(self.partitions(table))):
            self._shaped(table, df).write.insertInto(self.name(table), overwrite=True)

    def replace_partition(self, table: str, spec: dict[str, object], df: DataFrame) -> None:
        """Replace exactly one partition, emptying it when ``df`` has no rows."""
        # The statement runs in the DataFrame's own session, which is where
        # its temporary view lives (a streaming micro-batch has its own).
        session = df.sparkSession
        view = f"_claimlake_{uuid.uuid4().hex[:12]}"
        data_columns = [c for c in self.columns(table) if c not in spec]
        df.select(*data_columns).createOrReplaceTempView(view)
        try:
            literal = ", ".join(f"{k} = {int(v)}" for k, v in spec.items())
            session.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({literal}) "
                f"SELECT {', '.join(data_columns)} FROM {view}"
            )
        finally:
            session.catalog.dropTempView(view)

    def append(self, table: str, df: DataFrame) -> None:
        with _write_settings(df.sparkSession, "static", bool(self.partitions(table))):
            self._shaped(table, df).write.insertInto(self.name(table))

    def append_new_keys(self, table: str, df: DataFrame, key: str) -> None:
        """Add rows whose key (NULL as one value) is not stored yet; stored rows stay."""
        stored = self.table(table).select(F.col(key).alias("_stored"))
        fresh = df.join(stored, df[key].eqNullSafe(stored["_stored"]), "left_anti")
        self.append(table, fresh)

    def upsert(
        self, table: str, df: DataFrame, key: str, old_partitions: DataFrame | None = None, removed: DataFrame | None = None
    ) -> None:
        """Replace stored rows by key (NULL as one value), insert new keys and delete the ``removed`` ones.

        Only partitions holding an old version or a new row are rewritten: the
        new contents of those partitions are the stored rows without the
        incoming keys plus the incoming rows, checkpointed before the overwrite
        because they are read from the table being replaced. Callers that know
        where old versions may sit pass ``old_partitions`` (rows of partition
        values) and spare the scan of the table's keys.
        """
        parts = list(self.partitions(table))
        incoming = cut_lineage(df.select(*self.columns(table)))
        keys = incoming.select(F.col(key).alias("_key"))
        if removed is not None:
            keys = keys.unionByName(removed.select(F.col(key).alias("_key")))
        keys = keys.distinct()
        stored = self.table(table)
        if not parts:
            kept = stored.join(keys, stored[key].eqNullSafe(keys["_key"]), "left_anti")
            self.replace_all(table, cut_lineage(kept.unionByName(incoming)))
            return
        if old_partitions is None:
            old = stored.join(keys, stored[key].eqNullSafe(keys["_key"]), "left_semi").select(*parts)
        else:
            old = old_partitions.select(*parts)
        touched = old.unionByName(incoming.select(*parts)).distinct()
        # One row per touched partition: bounded by the table's partition
        # count, and turned into a filter that prunes partitions statically.
        values = touched.collect()
        pruned = self.partitions_holding(table, values)
        in_touched = pruned.join(touched, _null_safe_on(pruned, touched, parts), "left_semi")
        kept = in_touched.join(keys, in_touched[key].eqNullSafe(keys["_key"]), "left_anti")
        fresh = cut_lineage(kept.unionByName(incoming))
        self.replace_partitions(table, fresh)
        # Partitions whose rows have all moved away get no new ones and would keep the old.
        filled = {tuple(r) for r in fresh.select(*parts).distinct().collect()}
        self.drop_partitions(table, {tuple(r) for r in values} - filled)

    def apply_changes(self, table: str, changes: DataFrame, key: str) -> None:
        """Write ``row_changes`` of a table: only partitions that a changed row leaves or enters are rewritten.

        Without changes nothing is written.
        """
        if changes.isEmpty():
            return
        places = None
        if self.partitions(table):
            places = changes.select(F.explode("places").alias("_place")).select("_place.*")
        self.upsert(table, changes.where(F.col("after").isNotNull()).select("after.*"), key, places,
                    changes.where(F.col("after").isNull()))

    def drop_partitions(self, table: str, values: Iterable[tuple]) -> None:
        """Remove whole partitions, given their values in the table's partition column order."""
        for row in values:
            spec = ", ".join(f"{c} = {'NULL' if v is None else repr(str(v))}" for c, v in zip(self.partitions(table), row))
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({spec})")

    def partitions_holding(self, table: str, values) -> DataFrame:
        """Stored rows of the partitions whose values are listed, read with partition pruning.

        ``values`` are rows of partition values in the table's partition
        column order; with several columns the filter may admit a few more
        partitions (each column is matched on its own).
        """
        stored = self.table(table)
        if not values:
            return stored.limit(0)
        return stored.where(_partition_filter(list(self.partitions(table)), values))

    def drop(self) -> None:
        """Drop the database this warehouse created, with its tables."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
