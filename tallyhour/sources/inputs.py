"""Job input tables, loaded lazily and validated against their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhour.sources.folders import HadoopFolder
from tallyhour.sources.schemas import (
    LOOKUP_KEYS,
    SCHEMAS,
    InputError,
    validate_columns,
    validate_lookup,
)


def _table(name: str, description: str) -> property:
    return property(lambda inputs: inputs.table(name), doc=description)


class Inputs:
    """Input tables read from ``<folder>/<name>.parquet``, each a file or an optionally partitioned directory.

    Any table can be overridden with a DataFrame, such as a catalog table or a stored ledger::

        Inputs(spark, "s3a://bucket/raw", transfers=spark.table("chain.transfers"))
    """

    transfers = _table("transfers", "One row per delivery of a token movement.")
    balances = _table(
        "balances", "One row per delivery of a token account's end-of-day snapshot."
    )
    traces = _table(
        "traces", "One row per contract call on the chain where the rate is set."
    )
    payments = _table(
        "payments", "One row per instalment of a payout that was really made."
    )
    address_labels = _table(
        "address_labels", "One row per analyst's tag on an address."
    )
    registry = _table("registry", "One row per tracked address, with its partner.")
    bonuses = _table("bonuses", "One row per partner that has a flat weekly bonus.")
    tolerances = _table(
        "tolerances", "One row per partner that has an accepted back-test error."
    )
    memberships = _table(
        "memberships", "One row per period in which a partner is a member."
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.folder = None if folder is None else os.fspath(folder).rstrip("/")
        self._given = {
            name: _validate_if_lookup(name, df) for name, df in tables.items()
        }
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Inputs:
        """Resolve a job's ``source`` argument to an ``Inputs`` instance."""
        return source if isinstance(source, Inputs) else cls(spark, source)

    def replace(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the given tables overridden."""
        updated = Inputs(self.spark, self.folder, **tables)
        updated._given, updated._opened = self._given | updated._given, self._opened
        return updated

    def reopened(self, *names: str) -> Inputs:
        """Return a copy that refreshes the file listings of the named tables on next access."""
        refreshed = self.replace()
        refreshed._opened = {
            name: df for name, df in self._opened.items() if name not in names
        }
        return refreshed

    def table(self, name: str) -> DataFrame:
        """Return a table by name. Its file listing is cached, so use ``reopened`` to pick up new files."""
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = _validate_if_lookup(name, self._read(name))
        return self._opened[name]

    def digest(self, name: str) -> int | None:
        """Return an order-independent checksum of a lookup table's rows."""
        return self.table(name).selectExpr("bit_xor(xxhash64(*))").first()[0]

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and newly added files."""
        if name in self._given:
            raise InputError(
                f"{name}: a stream follows files, and cannot be given as a DataFrame"
            )
        self._read(name)
        path = self._path(name)
        if HadoopFolder(self.spark, path).is_file():
            # The file source rejects a single-file path, but accepts a glob that matches one file.
            path = f"{self.folder}/{{{name}.parquet}}"
        # The default maxFileAge skips new files whose modification time is over a week older than the latest file's.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(path).select(SCHEMAS[name].names)

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise InputError(f"{name}: no folder was given to read it from")
        path = f"{self.folder}/{name}.parquet"
        if not HadoopFolder(self.spark, path).exists():
            raise InputError(f"{name}: {path} does not exist")
        return path

    def _read(self, name: str) -> DataFrame:
        path = self._path(name)
        # Validate the inferred schema, since reading with the declared one would fill missing columns with nulls.
        df = self.spark.read.parquet(path)
        validate_columns(name, df.schema, allow_zoneless=True)
        if "timestamp_ntz" in dict(df.dtypes).values():
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return df


Source = str | os.PathLike | Inputs


def _validate_if_lookup(name: str, df: DataFrame) -> DataFrame:
    if name not in SCHEMAS:
        raise InputError(
            f"{name}: not an input table; expected one of {', '.join(SCHEMAS)}"
        )
    validate_columns(name, df.schema)
    if df.columns != SCHEMAS[name].names:
        df = df.select(SCHEMAS[name].names)
    return validate_lookup(name, df) if name in LOOKUP_KEYS else df
