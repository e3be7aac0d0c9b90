"""Incremental refresh of dim_users: merge a batch of new raw rows by user id.

The store keeps, next to dim_users, the mergeable per-user partial summaries
of each source (identity checks, cards, transactions), including ids that
are not users yet, so a user who signs up after their other rows arrived is
built correctly.  A merge touches only the users that appear in the batch:
their partial summaries are combined with the batch's, their dim_users rows
rebuilt, and every other row is carried over unchanged, with no shuffle.

Each merge writes a complete new version folder and commits it last, listing
the batch ids applied so far; a batch id that is already listed is skipped,
so applying the same batch twice leaves the table unchanged, and a merge that
stopped before its commit leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onboardlens.plans import warehouse
from onboardlens.plans.warehouse import USER_COLUMNS
from onboardlens.sources.store import table_exists

STATES = {
    "kyc_state": (warehouse.kyc_state, warehouse.merge_kyc_state, warehouse.finish_kyc),
    "card_state": (warehouse.card_state, warehouse.merge_card_state, warehouse.finish_card),
    "tx_state": (warehouse.transaction_state, warehouse.merge_transaction_state,
                 warehouse.finish_transactions),
}
SOURCES = {"kyc_state": "kyc_checks", "card_state": "card_activations",
           "tx_state": "account_transactions"}


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/v=*")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path) or []
    out = []
    for status in found:
        name = status.getPath().getName()
        if table_exists(spark, f"{root.rstrip('/')}/{name}/_commit"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = _versions(spark, root)
    return versions[-1] if versions else None


def _dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def read_store(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    version = current_version(spark, root) if version is None else version
    if version is None:
        raise FileNotFoundError(f"no committed dim_users store under {root}")
    base = _dir(root, version)
    return {name: spark.read.parquet(f"{base}/{name}")
            for name in ("dim_users", *STATES, "_commit")}


def read_dim_users(spark: SparkSession, root: str) -> DataFrame:
    """The current dim_users of the store."""
    return read_store(spark, root)["dim_users"]


def _write_version(spark: SparkSession, root: str, version: int, tables: dict[str, DataFrame],
                   batches: list[str]) -> None:
    base = _dir(root, version)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    spark.createDataFrame([(b,) for b in batches], "batch_id string") \
        .write.mode("overwrite").parquet(f"{base}/_commit")


def create_store(spark: SparkSession, root: str, users: DataFrame, kyc: DataFrame,
                 cards: DataFrame, tx: DataFrame, batch_id: str = "initial") -> None:
    """Build dim_users and its partial summaries from a full load and commit version 1."""
    raw = {"kyc_state": kyc, "card_state": cards, "tx_state": tx}
    states = {name: STATES[name][0](raw[name]) for name in STATES}
    dim = warehouse.assemble_dim_users(users, *[STATES[n][2](states[n]) for n in STATES])
    version = (current_version(spark, root) or 0) + 1
    _write_version(spark, root, version, {"dim_users": dim, **states}, [batch_id])


def merge_batch(spark: SparkSession, root: str, users: DataFrame, kyc: DataFrame,
                cards: DataFrame, tx: DataFrame, batch_id: str) -> bool:
    """Merge one batch of new raw rows into the stored dim_users.

    New users are inserted, users with new rows (or a new user row) are
    rebuilt, all others keep their stored rows.  Returns False when the batch
    id was already applied.
    """
    version = current_version(spark, root)
    store = read_store(spark, root, version)
    applied = [r.batch_id for r in store["_commit"].collect()]
    if batch_id in applied:
        return False
    raw = {"kyc_state": kyc, "card_state": cards, "tx_state": tx}
    touched = (users.select("user_id").unionByName(kyc.select("user_id"))
               .unionByName(cards.select("user_id")).unionByName(tx.select("user_id"))
               .distinct())
    new_states = {}
    for name, (state_of, merge, _finish) in STATES.items():
        old = store[name]
        changed = merge(old.join(touched, "user_id", "left_semi")
                        .unionByName(state_of(raw[name])))
        new_states[name] = old.join(touched, "user_id", "left_anti").unionByName(changed)
    old_dim = store["dim_users"]
    all_users = (old_dim.select(*USER_COLUMNS).join(users.select("user_id"), "user_id", "left_anti")
                 .unionByName(users.select(*USER_COLUMNS)))
    rebuilt = warehouse.assemble_dim_users(
        all_users.join(touched, "user_id", "left_semi"),
        *[STATES[n][2](new_states[n].join(touched, "user_id", "left_semi")) for n in STATES])
    dim = old_dim.join(touched, "user_id", "left_anti").unionByName(rebuilt)
    _write_version(spark, root, version + 1, {"dim_users": dim, **new_states}, [*applied, batch_id])
    return True
