"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

import json
import re
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from deskpulse.errors import NotReadyError


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths_exist(spark: SparkSession, *paths: str) -> None:
    """Raise ``NotReadyError`` listing any input paths that do not exist."""
    if missing := [path for path in paths if not exists(spark, path)]:
        raise NotReadyError(f"Input is missing: {', '.join(missing)}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_same_path(spark: SparkSession, *paths: str) -> bool:
    """Return whether all paths, relative or absolute, resolve to the same fully qualified path."""
    resolved = (resolve_hadoop_path(spark, path) for path in paths)
    return (
        len(
            {
                file_system.makeQualified(hadoop_path).toString()
                for file_system, hadoop_path in resolved
            }
        )
        == 1
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_parquet(
    spark: SparkSession, schema: StructType | str | None, *paths: str
) -> DataFrame:
    """Read Parquet from the given paths without glob expansion. Passing a schema skips schema inference."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        *map(escape_glob, paths)
    )


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using Zstandard, which compresses IDs and timestamps much better than Spark's default."""
    return df.write.option("compression", "zstd")


def read_parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names of a Parquet file or of one file in a directory, or None if there are no files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        try:
            return read_parquet(spark, None, path).columns
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
    parquet = spark._jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(hadoop_path, file_system.getConf())
    )
    try:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields().toArray()
        ]
    finally:
        reader.close()


def write_json(
    spark: SparkSession, path: str, document: Any, atomically: bool = False
) -> None:
    """Write a JSON document to a single file. If ``atomically`` is set, write a temporary file and rename it."""
    content = (json.dumps(document, indent=2) + "\n").encode()
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    write_path = hadoop_path.suffix(".draft") if atomically else hadoop_path
    stream = file_system.create(write_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if atomically:
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(write_path, hadoop_path, rename_options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document from a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
