"""Read delivered CSV files, optionally compressed, from a directory or an explicit file list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.csv_text import has_csv_name
from aeromargin.schemas import STRING, build_schema
from aeromargin.session import create_small_dataframe, with_fixed_splits
from aeromargin.sources.folders import Folder


def read_csv_folder(
    spark: SparkSession, root: str, feed: str | None = None, files: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return a listing of the files under ``root`` (or only ``files``) and the CSV files' lines.

    The listing has ``file_id``, ``file_name``, ``feed`` (the subdirectory) and, for skipped files,
    a ``fault``: ``not_csv``, or ``hidden_name`` for a leading dot or underscore, which Spark
    ignores. If ``feed`` is given and has no subdirectory, top-level files are assigned to it.

    Files are read as plain text so that Spark can split large ones. Each line has ``file_id``,
    ``split`` (the split's byte offset), ``serial`` (consecutive within a split) and ``line_text``.
    These values are stable across repeated reads.
    """
    folder = Folder(spark, root)
    sources = [folder.resolve(name) for name in dict.fromkeys(files)] or [folder]
    text_df = spark.read.text(
        [src.path for src in sources], lineSep="\n", recursiveFileLookup=True
    )
    depth = 0 if files else folder.depth() - folder.is_file()

    def to_relative_path(path_col: str) -> Column:
        """Strip the scheme, the host and, unless ``files`` was given, the root prefix."""
        return F.regexp_extract(
            path_col, rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)", 1
        )

    lines_df = text_df.filter(has_csv_name(F.col("_metadata.file_name"))).select(
        *named_expressions(
            file_id=F.xxhash64(to_relative_path("_metadata.file_path")),
            split=F.col("_metadata.file_block_start"),
            serial=F.monotonically_increasing_id(),
            line_text=F.regexp_replace("value", r"\r\z", ""),
        )
    )
    hidden_paths = [(path,) for src in sources for path in src.hidden_entries()]
    hidden_df = create_small_dataframe(
        spark, hidden_paths, build_schema(path=STRING)
    ).selectExpr("path", "true AS hidden")
    files_df = (
        _listing(text_df)
        .selectExpr("value AS path", "false AS hidden")
        .union(hidden_df)
    )
    file_name = to_relative_path("path")
    subdir = F.nullif(F.regexp_extract(file_name, "^([^/]+)/", 1), F.lit(""))
    default_feed = F.lit(feed if files or feed and not folder.has(feed) else None).cast(
        STRING
    )
    metadata_cols = named_expressions(
        file_id=F.xxhash64(file_name),
        file_name=file_name,
        feed=default_feed if files else F.coalesce(subdir, default_feed),
        fault=F.when(~has_csv_name(file_name), "not_csv").when(
            F.col("hidden"), "hidden_name"
        ),
    )
    return files_df.select(*metadata_cols), with_fixed_splits(lines_df)


def _listing(df: DataFrame) -> DataFrame:
    """Return the paths in Spark's file index for ``df`` without moving them out of the JVM.

    A scan would miss empty files because they produce no splits.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark)
