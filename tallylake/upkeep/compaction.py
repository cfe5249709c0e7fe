"""Compaction of the small files written by micro-batches into fewer, larger files."""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, regexp_extract, xxhash64

from tallylake.sources.catalog_table import CatalogTable
from tallylake.sources.table import TARGET_FILE_BYTES, TableSpec
from tallylake.sources.warehouse import Warehouse

# Large enough to keep the cluster busy, but small enough that a commit doesn't block other writers for long.
_FILES_PER_CORE_PER_COMMIT = 16


def get_file_inventory(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the number of data ``files`` and ``bytes`` per ``partition``, without reading rows or blocking writers."""
    warehouse[spec].create()
    options = {
        "pathGlobFilter": "*.parquet",
        "recursiveFileLookup": True,
        "ignoreMissingFiles": True,
    }
    files_df = (
        warehouse.spark.read.format("binaryFile")
        .options(**options)
        .load(str(warehouse.folder_of(spec)))
    )
    partition = regexp_extract("path", r"=([^/]*)/[^/]*$", 1).alias("partition")
    return files_df.groupBy(partition).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    warehouse: Warehouse,
    spec: TableSpec,
    target_bytes: int = TARGET_FILE_BYTES,
    files_per_commit: int | None = None,
) -> list[str]:
    """Compact the partitions that have more files than their size requires, and return their names.

    Partitions are committed in groups, so an interrupted run keeps its progress. Only the current group's
    partitions are locked, so a stream blocks only if it writes to one of them, and for at most one group.
    Superseded row versions are dropped during the rewrite.

    Compacted data compresses better, so a partition may need several passes; once this returns, a rerun is a
    no-op. Table formats that track their own files use their native compaction, and an empty list is returned.
    """
    table = warehouse[spec]
    if isinstance(table, CatalogTable) and table.format != "parquet":
        warehouse.spark.sql(build_compaction_sql(table, target_bytes))
        return []
    files_per_commit = (
        files_per_commit
        or _FILES_PER_CORE_PER_COMMIT * warehouse.spark.sparkContext.defaultParallelism
    )
    compacted_counts: dict[str, int] = {}
    target_counts = _get_target_file_counts(warehouse, spec, target_bytes)
    while target_counts:
        for group in _batch_partitions(target_counts, files_per_commit):
            table.rewrite(
                list(group),
                partial(_repartition_by_file_counts, spec, group),
                keep_layout=True,
            )
        compacted_counts |= target_counts
        next_counts = (
            _get_target_file_counts(warehouse, spec, target_bytes)
            if max(target_counts.values()) > 1
            else {}
        )
        target_counts = {
            name: count
            for name, count in next_counts.items()
            if count < compacted_counts.get(name, 0)
        }
    return sorted(compacted_counts)


def build_compaction_sql(table: CatalogTable, target_bytes: int) -> str:
    """Build the SQL statement that runs the table format's native compaction. Only Iceberg is supported."""
    if table.format != "iceberg":
        raise ValueError(
            f"{table.name} is stored as {table.format}; compact it with that format's own command"
        )
    options = f"map('target-file-size-bytes', '{target_bytes}')"
    return f"CALL {table.catalog}.system.rewrite_data_files(table => '{table.name}', options => {options})"


def _get_target_file_counts(
    warehouse: Warehouse, spec: TableSpec, target_bytes: int
) -> dict[str, int]:
    """Return the target file count for each partition that has more files than its size requires."""
    target_count = ceil(col("bytes") / target_bytes)
    fragmented_df = get_file_inventory(warehouse, spec).filter(
        col("files") > target_count
    )
    return dict(sorted(fragmented_df.select("partition", target_count).collect()))


def _batch_partitions(
    file_counts: Mapping[str, int], files_per_group: int
) -> Iterator[dict[str, int]]:
    group: dict[str, int] = {}
    for name, count in file_counts.items():
        group[name] = count
        if sum(group.values()) >= files_per_group:
            yield group
            group = {}
    if group:
        yield group


def _repartition_by_file_counts(
    spec: TableSpec, file_counts: Mapping[str, int], rows: DataFrame
) -> DataFrame:
    """Repartition so each output file of a large partition gets its own task, while single-file partitions share tasks.

    Rows are hashed by source file and row index, which is deterministic on retry and spreads even identical rows.
    """
    offsets = accumulate(file_counts.values(), initial=0)
    map_entries = ", ".join(
        f"'{name}', array({offset}, {file_counts[name]})"
        for name, offset in zip(file_counts, offsets)
    )
    offset_and_count = expr(f"map({map_entries})")[
        col(spec.partitioning.column).cast("string")
    ]
    rows = spec.current(
        rows.withColumn(
            "_place", xxhash64("_metadata.file_name", "_metadata.row_index")
        )
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_cores, len(file_counts)),
        sum(count for count in file_counts.values() if count > 1),
    )
    return rows.repartitionById(
        num_tasks,
        ((offset_and_count[0] + pmod("_place", offset_and_count[1])) % num_tasks).cast(
            "int"
        ),
    )
