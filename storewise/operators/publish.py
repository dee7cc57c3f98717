"""Publishing sets of tables so that readers only ever see audited ones.

Each run stages a set's tables in a folder of their own, a new version. If the
version passes its audit, one row naming it is appended to the set's list of
publications. That single write moves readers from all the old tables to all
the new ones at once; a run that fails its audit, or stops anywhere before it,
leaves them where they were. Published versions are never changed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.catalog import remove_folder, write_table
from storewise.operators.merge import read_if_exists

VERSIONS, PUBLICATIONS = "versions", "publications"


@dataclass(frozen=True)
class TableSet:
    """Tables that are published together, their audit, and the pass rates that let them through.

    ``audit`` gets the staged tables by name and returns one row per check
    with a boolean ``passed``.
    """

    name: str
    tables: Mapping[str, DataFrame]
    audit: Callable[[Mapping[str, DataFrame]], DataFrame]
    accepts: Callable[[float], bool]


@dataclass(frozen=True)
class StagedSet:
    """A written version, with the rows and a fingerprint of each table."""

    version: str
    tables: Mapping[str, DataFrame]
    n_rows: Mapping[str, int]
    fingerprint: str


def stage(spark: SparkSession, tables: Mapping[str, DataFrame], set_dir: str) -> StagedSet:
    """Write ``tables`` as a new version under ``set_dir``, unseen by readers."""
    version = uuid.uuid4().hex
    written, n_rows, marks = {}, {}, []
    for name, table in tables.items():
        path = os.path.join(set_dir, VERSIONS, version, name)
        table.write.parquet(path)
        written[name] = spark.read.parquet(path)
        found = written[name].agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
        n_rows[name] = found[0]
        marks.append(f"{name}:{written[name].schema.simpleString()}:{found[0]}:{found[1]}")
    return StagedSet(version, written, n_rows, "\n".join(marks))


def _newest(publications: DataFrame) -> tuple[int, str, str] | None:
    row = publications.orderBy(F.desc("sequence"), F.desc("version")).select("sequence", "version", "fingerprint").first()
    return tuple(row) if row else None


def published_version(spark: SparkSession, set_dir: str) -> str | None:
    """The version that readers of a set get; None before the first publication."""
    publications = read_if_exists(spark, os.path.join(set_dir, PUBLICATIONS))
    newest = _newest(publications) if publications is not None else None
    return newest[1] if newest else None


def read_published(spark: SparkSession, set_dir: str, *names: str) -> list[DataFrame]:
    """The published tables ``names`` of a set, all of one version."""
    version = published_version(spark, set_dir)
    if version is None:
        raise ValueError(f"nothing has been published under {set_dir}")
    return [spark.read.parquet(os.path.join(set_dir, VERSIONS, version, name)) for name in names]


def publish(spark: SparkSession, staged: StagedSet, set_dir: str) -> None:
    """Make a staged version the published one; it goes if the published tables already hold the same rows."""
    path = os.path.join(set_dir, PUBLICATIONS)
    publications = read_if_exists(spark, path)
    newest = _newest(publications) if publications is not None else None
    if newest and newest[2] == staged.fingerprint:
        remove_folder(spark, os.path.join(set_dir, VERSIONS, staged.version))
        return
    row = (newest[0] + 1 if newest else 1, staged.version, staged.fingerprint)
    # One file, which appears as a whole or not at all.
    spark.createDataFrame([row], "sequence long, version string, fingerprint string").coalesce(1).write.mode("append").parquet(path)


def audit_and_publish(spark: SparkSession, table_set: TableSet, set_dir: str) -> list[tuple]:
    """Stage a set, audit what was written, and publish it if it passes.

    The results of the last audit stay in ``check_results`` under ``set_dir``,
    and so does a version that failed it, for inspection. Returns a row per
    table: name, set, rows, checks, passed checks, pass rate, published.
    """
    staged = stage(spark, table_set.tables, set_dir)
    path = os.path.join(set_dir, "check_results")
    write_table(table_set.audit(staged.tables).coalesce(1), path)
    checks, passed = spark.read.parquet(path).agg(F.count("*"), F.count_if("passed")).first()
    rate = passed / checks if checks else 0.0
    accepted = table_set.accepts(rate)
    if accepted:
        publish(spark, staged, set_dir)
    return [(name, table_set.name, n, checks, passed, rate, accepted) for name, n in staged.n_rows.items()]
