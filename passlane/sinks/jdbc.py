"""Deliver a keyed table to a relational database as one upsert transaction.

Spark's JDBC writer appends or overwrites but cannot upsert. The batch is
therefore written in parallel to a staging table (``write.jdbc``, batched
inserts from every task), and a single ``MERGE`` (or ``INSERT ... ON
CONFLICT``) statement, run on the driver in one transaction, moves it into
the target. Readers of the target see the old rows or the new ones, never
a partial load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_statement(table: str, staging: str, key: list[str], columns: list[str],
                    dialect: str = "postgresql") -> str:
    """The statement that upserts ``staging`` into ``table`` on ``key``."""
    cols = ", ".join(columns)
    updates = [c for c in columns if c not in key]
    if dialect == "postgresql":
        sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in updates)
        return (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
                f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {sets}")
    on = " AND ".join(f"t.{c} = s.{c}" for c in key)
    sets = ", ".join(f"{c} = s.{c}" for c in updates)
    values = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")


def publish_jdbc(df: DataFrame, url: str, table: str, key: list[str],
                 properties: dict[str, str] | None = None, dialect: str = "postgresql",
                 batch_size: int = 10_000) -> None:
    """Upsert ``df`` into ``table`` at ``url`` on ``key``.

    The target must exist with a unique constraint on ``key``. The staging
    table ``<table>_staging`` is replaced on every call.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .option("truncate", "true").jdbc(url, staging, properties=props))
    statement = merge_statement(table, staging, key, df.columns, dialect)
    jvm = df.sparkSession.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for name, value in props.items():
        java_props.setProperty(name, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
