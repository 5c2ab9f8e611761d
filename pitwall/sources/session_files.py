"""A feed delivered as one file per session, some of which may be damaged.

Files lie in folders named after their session, as a table partitioned by
Season, RoundNumber and SessionName. Which files are damaged is found by
comparison: every file that is listed must give the rows that its own footer
promises.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.joins import stored_small

SESSION = ["Season", "RoundNumber", "SessionName"]


class SessionFiles(NamedTuple):
    """``feed``: all rows of sound sessions. ``files``: every file with its session, ``Rows`` and ``Error``, NULL if it is sound."""

    feed: DataFrame
    files: DataFrame


def _read(spark: SparkSession, path: str, tolerant: bool) -> DataFrame:
    return spark.read.schema(schemas.FEED).option("ignoreCorruptFiles", tolerant).parquet(path)


def _error(spark: SparkSession, root: str, file: str) -> str:
    """Why a file cannot be read."""
    try:
        spark.read.schema(schemas.FEED).option("ignoreCorruptFiles", False).option("basePath", root).parquet(file).write.format("noop").mode("overwrite").save()
    except (PySparkException, Py4JError) as error:
        cause = getattr(error, "java_exception", None)
        while cause is not None and cause.getCause() is not None:
            cause = cause.getCause()
        return (str(cause.getMessage()) if cause is not None else str(error)).splitlines()[0]
    return "fewer rows than the file's footer states"


def read_session_files(spark: SparkSession, root: str) -> SessionFiles:
    """Read every session whose files are all sound.

    A session with a damaged file is left out whole, since its fastest lap may
    be in the lost rows. Rows are counted where they lie; the driver holds the
    names of the files, and tries only damaged ones one by one, for their error.
    """
    place = F.col("_metadata.file_path").alias("File")
    whole = _read(spark, root, True)
    # Spark writes the same local path with one slash or with three.
    listed = spark.createDataFrame([(file.replace(":///", ":/", 1),) for file in whole.inputFiles()], "File string")
    # Counting alone reads footers; a digest of all columns makes Spark decode every page.
    digest = F.bit_xor(F.xxhash64(*[f.name for f in schemas.FEED.fields if f.name not in SESSION]))
    promised = whole.groupBy(place).agg(F.count(F.lit(1)).alias("_promised"))
    found = whole.groupBy(place).agg(F.count(F.lit(1)).alias("Rows"), digest.alias("_digest"))
    files = stored_small(listed.join(promised, "File", "left").join(found, "File", "left"))
    sound = F.coalesce((F.col("_promised") == F.coalesce("Rows", F.lit(0))), F.lit(False))
    damaged = [row["File"] for row in files.where(~sound).select("File").collect()]
    with ThreadPoolExecutor(8) as pool:
        errors = list(pool.map(lambda file: (file, _error(spark, root, file)), damaged))
    part = {"Season": "int", "RoundNumber": "int", "SessionName": "string"}
    named = files.join(spark.createDataFrame(errors, "File string, Error string"), "File", "left").select(
        "File", *[F.url_decode(F.url_decode(F.regexp_extract("File", f"/{name}=([^/]*)/", 1))).try_cast(kind).alias(name) for name, kind in part.items()],
        F.coalesce("Rows", F.lit(0)).alias("Rows"), "Error",
    )
    named = stored_small(named)
    broken = named.where(F.col("Error").isNotNull()).select(*SESSION).distinct()
    return SessionFiles(_read(spark, root, True).join(broken, SESSION, "left_anti"), named)
