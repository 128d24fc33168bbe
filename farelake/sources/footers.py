"""Read Parquet footer metadata on the executors without scanning row data."""

from pyspark.sql import DataFrame, SparkSession


def read_file_footers(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """Return ``path``, ``layout``, ``codec`` and ``row_count`` per data file under ``pattern``.

    ``layout`` is a schema fingerprint covering column names, order and types. On storage that
    Arrow cannot open, every column except ``path`` is null.
    """

    def read_footer_batches(batches):
        from hashlib import sha256
        from urllib.parse import quote

        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        string_fields = [(name, pa.string()) for name in ("path", "layout", "codec")]
        schema = pa.schema([*string_fields, ("row_count", pa.int64())])

        def read_footer(path):
            try:
                uri = quote(path.replace("s3a://", "s3://", 1), safe=":/@")
                fs, fs_path = FileSystem.from_uri(uri)
                footer = pq.read_metadata(fs_path, filesystem=fs)
            except (OSError, pa.ArrowException):
                return {"path": path}
            columns = [footer.schema.column(i) for i in range(footer.num_columns)]
            layout = [(c.path, c.physical_type, str(c.logical_type)) for c in columns]
            codecs = {
                footer.row_group(group_idx).column(column_idx).compression.lower()
                for group_idx in range(footer.num_row_groups)
                for column_idx in range(footer.num_columns)
            }
            return {
                "path": path,
                "layout": sha256(repr(layout).encode()).hexdigest()[:16],
                "codec": ",".join(sorted(codecs)) or None,
                "row_count": footer.num_rows,
            }

        for batch in batches:
            footers = [read_footer(path) for path in batch["path"].to_pylist()]
            yield pa.RecordBatch.from_pylist(footers, schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    return files_df.select("path").mapInArrow(
        read_footer_batches, "path string, layout string, codec string, row_count long"
    )
