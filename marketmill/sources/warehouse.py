"""The seven typed, validated warehouse tables that reports and users query."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.numbers import MONEY, money_sum_or_zero
from marketmill.operators.constraints import validate
from marketmill.operators.joins import lookup, union_all
from marketmill.runtime import run_concurrently
from marketmill.sources import files
from marketmill.sources.keyed_table import TOMBSTONE, KeyedTable
from marketmill.sources.raw import RawTables, ShopTables
from marketmill.sources.schemas import RAW_SCHEMAS, WAREHOUSE_TABLES
from marketmill.sources.store import Store

# The column whose sum (or count of true values) is the control total used to check a table's load for completeness.
CONTROL_COLUMNS = {
    "customers": "city_name_standardized",
    "sellers": "was_standardized",
    "products": "product_weight_g",
    "orders": "is_gift_order",
    "order_items": "price",
    "payments": "payment_value",
    "reviews": "review_score",
}

# Tables that support incremental updates, and the key column used to replace their rows.
UPDATE_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "payments": "order_id",
    "reviews": "review_id",
}

VERDICT_SQL = "if(reason = '', 'loaded', 'rejected') AS verdict"


@dataclass(frozen=True)
class WarehouseState:
    """An entry in the warehouse's transaction log. The latest entry defines the current state."""

    entry: int = 0
    load: int = 0
    complete: bool = False
    source: str | None = None
    fingerprint: str | None = None
    updates: int = 0


class Warehouse:
    """Validated tables stored under `warehouse/` in a job's output folder.

    A load writes each table in one pass: valid rows to `<table>/verdict=loaded`, quarantined rows to `verdict=rejected`.
    Incremental updates are stored separately and merged on read. A load or update is committed atomically for all
    tables by its transaction log entry. Concurrent writers are not supported.
    """

    def __init__(self, store: Store):
        self.spark = store.spark
        self.store = store.section("warehouse")
        log_paths = files.glob_paths(self.spark, self.store.folder, "_log/*.json")
        self.state = (
            WarehouseState(**json.loads(files.read_text(self.spark, log_paths[-1])))
            if log_paths
            else WarehouseState()
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._judged(name).where("verdict = 'loaded'").drop("reason", "verdict")

    def rejected(self, name: str) -> DataFrame:
        """Return a table's quarantined rows with their rejection `reason`."""
        return self._judged(name).where("verdict = 'rejected'").drop("verdict")

    def tables(self) -> dict[str, DataFrame]:
        if not self.is_loaded():
            raise FileNotFoundError(f"no complete load in {self.store.folder}")
        return {name: self[name] for name in WAREHOUSE_TABLES}

    def is_loaded(self) -> bool:
        """Return whether all tables come from a single completed load."""
        return self.state.complete

    def differs_from(self, raw: RawTables) -> bool:
        """Return whether the raw tables exist and their fingerprint differs from that of the last load."""
        return raw.fingerprint() not in (None, self.state.fingerprint)

    def load(
        self, tables: Mapping[str, DataFrame], raw: RawTables | None = None
    ) -> DataFrame:
        """Validate and overwrite tables, register them as temp views, and return their control totals.

        The load supersedes earlier updates. `raw` is recorded as the source for lineage.
        """
        lineage = (
            {"source": str(raw.folder), "fingerprint": raw.fingerprint()} if raw else {}
        )
        self._log(WarehouseState(load=self.state.load + 1, **lineage))
        run_concurrently(
            self.spark,
            {name: partial(self._load_table, name, df) for name, df in tables.items()},
        )
        self._log(
            replace(self.state, complete=tables.keys() == WAREHOUSE_TABLES.keys())
        )
        return self.control_totals(tables)

    def _load_table(self, name: str, df: DataFrame) -> None:
        self.store.write(
            name,
            validate(df, WAREHOUSE_TABLES[name]).selectExpr("*", VERDICT_SQL),
            partition_by="verdict",
        )
        self[name].createOrReplaceTempView(name)

    def update(self, changes: Mapping[str, tuple[DataFrame, DataFrame]]) -> None:
        """Apply each table's (keys, rows) pair: validate the new rows and replace all existing rows with those keys."""
        run_concurrently(
            self.spark,
            {
                name: partial(self._update_table, name, *change)
                for name, change in changes.items()
            },
        )
        self._log(replace(self.state, updates=self.state.updates + 1))
        for name in changes:
            self[name].createOrReplaceTempView(name)

    def _update_table(
        self, name: str, keys_df: DataFrame, updates_df: DataFrame
    ) -> None:
        """Store each distinct row with its count in `copies`, plus a null-`reason` marker row per replaced key."""
        overlay = self._overlay(name)
        superseded_dfs = [keys_df]
        if (previous_df := overlay.read(near=keys_df)) is not None:
            superseded_dfs.append(
                lookup(previous_df, keys_df, UPDATE_KEYS[name], "left_semi").drop(
                    "copies"
                )
            )
        current_df = validate(updates_df, WAREHOUSE_TABLES[name]).withColumn(
            "is_current", F.lit(True)
        )
        counts_df = (
            union_all([current_df, *superseded_dfs])
            .groupBy(*overlay.key)
            .agg(F.count("is_current").alias("copies"))
        )
        overlay.commit(
            self.state.updates,
            counts_df.selectExpr(
                "*", f"copies = 0 AND reason IS NOT NULL AS {TOMBSTONE}"
            ),
        )

    def keyed_table(self, name: str, key: Sequence[str], bucket_by: str) -> KeyedTable:
        """Return a keyed table whose version `state.updates` becomes visible only once the next `update` completes."""
        store = self.store.section(f"updates/{name}")
        return KeyedTable(
            store, key, bucket_by=[bucket_by], versions=self.state.updates
        )

    def _overlay(self, name: str) -> KeyedTable:
        return self.keyed_table(
            name, [*WAREHOUSE_TABLES[name].schema.names, "reason"], UPDATE_KEYS[name]
        )

    def _judged(self, name: str) -> DataFrame:
        base_df = self.store.read(
            name,
            WAREHOUSE_TABLES[name]
            .schema[:]
            .add("reason", "string")
            .add("verdict", "string"),
        )
        if (
            not (self.state.updates and name in UPDATE_KEYS)
            or (overlay_df := self._overlay(name).read()) is None
        ):
            return base_df
        replaced_keys_df = overlay_df.where("reason IS NULL").select(UPDATE_KEYS[name])
        updates_df = overlay_df.selectExpr(
            "*", VERDICT_SQL, "explode(array_repeat(0, int(copies)))"
        ).select(*base_df.columns)
        return lookup(
            base_df, replaced_keys_df, UPDATE_KEYS[name], "left_anti"
        ).unionByName(updates_df)

    def _log(self, state: WarehouseState) -> None:
        state = replace(state, entry=self.state.entry + 1)
        files.write_text(
            self.spark,
            self.store.path(f"_log/{state.entry:010d}.json"),
            json.dumps(asdict(state)),
        )
        self.state = state

    def control_totals(
        self, names: Iterable[str] = tuple(WAREHOUSE_TABLES)
    ) -> DataFrame:
        """Return each table's loaded and rejected row counts and control total, computed from the stored data."""

        def compute_totals(name: str) -> DataFrame:
            is_loaded = F.col("verdict") == "loaded"
            return self._judged(name).agg(
                *alias_columns(
                    table_name=F.lit(name),
                    loaded_rows=F.count_if(is_loaded),
                    rejected_rows=F.count_if(~is_loaded),
                    control_total=money_sum_or_zero(
                        F.when(is_loaded, F.col(CONTROL_COLUMNS[name]).cast(MONEY))
                    ),
                )
            )

        return union_all(map(compute_totals, names))

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run Spark SQL against the warehouse tables, binding `:name` markers from `parameters`."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement, args=dict(parameters or {}))

    def save_bucketed(self, database: str, num_buckets: int) -> None:
        """Save bucketed copies of the tables to a catalog database, so joins on order_id avoid a shuffle.

        Tables without an order_id are bucketed by their primary key.
        """
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
        )
        for name, table in WAREHOUSE_TABLES.items():
            key = (
                "order_id" if "order_id" in table.schema.names else table.primary_key[0]
            )
            writer = (
                self[name]
                .repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(f"{database}.{name}", format="parquet", mode="overwrite")


class LoadedTables(ShopTables):
    """Warehouse tables keyed by raw table name. Category translations are derived from the products table."""

    def __init__(self, warehouse: Warehouse):
        tables = {
            WAREHOUSE_TABLES[name].raw_name: df
            for name, df in warehouse.tables().items()
        }
        translation_df = tables["products"].select(
            *RAW_SCHEMAS["category_translation"].names
        )
        self._tables = tables | {"category_translation": translation_df}

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def load_report_tables(spark: SparkSession, source: str) -> ShopTables:
    """Return a report's input: the raw tables in `source`, or the loaded tables if it contains only a warehouse."""
    raw = RawTables(spark, source)
    if (
        files.exists(spark, files.join(source, "warehouse/_log"))
        and raw.fingerprint() is None
    ):
        return LoadedTables(Warehouse(Store(spark, source)))
    return raw
