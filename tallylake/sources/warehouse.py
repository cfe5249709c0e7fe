"""Storage for a deployment's tables, streaming checkpoints and trained models."""

from dataclasses import replace
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.catalog_table import CatalogTable
from tallylake.sources.files import SharedPath
from tallylake.sources.folder_table import FolderTable
from tallylake.sources.scratch import materialize
from tallylake.sources.table import Table, TableSpec, by_hash


class Warehouse:
    """Tables stored under one root folder. ``warehouse[spec]`` returns the table at ``root/layer/table``.

    ``buckets`` sets the partition count for hash-partitioned tables that are still empty. It is persisted with each
    table, so later runs can omit it. Updates rewrite whole buckets, so aim for a few hundred megabytes per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        checkpoints: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.checkpoints = (
            SharedPath(spark, checkpoints) if checkpoints else self.root / "checkpoints"
        )
        self._buckets = buckets
        self._tables: dict[str, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables[spec.name] = self._open(self._with_stored_buckets(spec))
        return self._tables[spec.name]

    def create(self, *specs: TableSpec) -> None:
        """Create the given tables if they do not exist."""
        for spec in specs:
            self[spec].create()

    def register_views(self, *specs: TableSpec) -> None:
        """Register each table's current rows as a temporary view named ``layer_table``, for use in ``spark.sql``."""
        for spec in specs:
            self[spec].settled().createOrReplaceTempView(spec.view_name)

    def pinned(self, df: DataFrame) -> DataFrame:
        """Return a repeatable snapshot of a table read. A no-op for folder tables, whose files are listed only once."""
        return df

    def folder_of(self, spec: TableSpec) -> SharedPath:
        """Return the folder that holds a table's files."""
        return self.root / spec.name.replace(".", "/")

    def leftovers(self, spec: TableSpec) -> list[SharedPath]:
        """List a table's non-empty staging directories orphaned by killed writes. Readers never see their data."""
        folder = self.folder_of(spec)
        pattern = "{.spark-staging-*,_temporary}"
        if not folder.names(pattern):
            return []
        # While the table lock is held, no staging directory can belong to an active write.
        with self[spec].exclusive():
            return [
                folder / name
                for name in folder.names(pattern)
                if (folder / name).size()
            ]

    def note_time(self, name: str, timestamp: datetime) -> None:
        """Persist a named timestamp that would otherwise require a table scan to look up."""
        (self.root / f"notes/{name}").write_bytes(timestamp.isoformat().encode())

    def noted_time(self, name: str) -> datetime | None:
        """Return the timestamp last saved under ``name``, or None if it is missing or currently being written."""
        try:
            return datetime.fromisoformat(
                (self.root / f"notes/{name}").read_bytes().decode()
            )
        except (Py4JJavaError, ValueError):
            return None

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a trained model as a new version. Earlier versions are retained so past scores can be explained."""
        version_dir = self.root / f"models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        model.save(str(version_dir))
        (version_dir / "_SUCCESS").touch()

    def model_path(self, name: str) -> str:
        """Return the path of the latest fully saved version of a model."""
        folder = self.root / f"models/{name}"
        for version in reversed(folder.names("*")):
            if (folder / version / "_SUCCESS").exists():
                return str(folder / version)
        raise FileNotFoundError(f"no model has been saved in {folder}")

    def _with_stored_buckets(self, spec: TableSpec) -> TableSpec:
        if not spec.partitioning.hashed:
            return spec
        folder = self.folder_of(spec)
        if self._buckets and not folder.names("{_buckets-*,bucket=*}"):
            (folder / f"_buckets-{self._buckets}").touch()
        for name in folder.names("_buckets-*"):
            spec = replace(
                spec,
                partitioning=by_hash(
                    spec.partitioning.hashed, int(name.partition("-")[2])
                ),
            )
        return spec

    def _open(self, spec: TableSpec) -> Table:
        return FolderTable(spec, self.folder_of(spec))


class CatalogWarehouse(Warehouse):
    """Tables registered in a Spark catalog as ``catalog.layer.table``, so any SQL client can query them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        checkpoints: str | None = None,
        catalog: str = "spark_catalog",
        table_format: str = "parquet",
        buckets: int | None = None,
    ):
        super().__init__(spark, root, checkpoints, buckets)
        self.catalog = catalog
        self.table_format = table_format

    def pinned(self, df: DataFrame) -> DataFrame:
        # Materialize, because each scan of a catalog table may pick up rows added by concurrent writers.
        return materialize(df)

    def _open(self, spec: TableSpec) -> Table:
        return CatalogTable(spec, self.folder_of(spec), self.catalog, self.table_format)
