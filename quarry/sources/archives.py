"""Archive sources: weather summaries packed as gzip tar files of station CSVs.

A gzip stream cannot be split, so each archive is read whole by one task; the
archives themselves are spread over tasks by ``mapInPandas``, and only the
parsed rows leave the Python worker.  Numbers are parsed leniently (blank or
non-numeric text becomes null) and missing-value codes stay as numbers.
"""

from __future__ import annotations

import csv
import io
import tarfile
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package, work_path
from quarry.sources.tables import Tables

RAW_WEATHER_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])
KEEP = ("STATION", "DATE", "LATITUDE", "LONGITUDE", "NAME", "TEMP")
#: Weather rows that leave a task's Python at once.
FRAME_ROWS = 10_000


def _number(text):
    if text is None:
        return None
    try:
        return float(text.strip())
    except ValueError:
        return None


def station_rows(lines: Iterable[str]) -> Iterator[tuple]:
    """Rows of one station CSV: header dropped, six columns kept, numbers parsed leniently."""
    reader = csv.reader(lines)
    header = next(reader, None)
    if not header:
        return
    index = {name.strip(): i for i, name in enumerate(header)}
    pos = [index.get(k) for k in KEEP]

    def cell(row, i):
        return row[i] if i is not None and i < len(row) else None

    for row in reader:
        if not row:
            continue
        st, date, lat, lon, name, temp = (cell(row, i) for i in pos)
        yield st, date.strip() if date else date, _number(lat), _number(lon), name, _number(temp)


def archive_rows(archive: BinaryIO) -> Iterator[tuple]:
    """Rows of every station CSV in an archive, read as they are asked for."""
    with tarfile.open(fileobj=archive, mode="r:gz") as tar:
        for member in tar:
            if member.isfile() and member.name.endswith(".csv"):
                yield from station_rows(io.TextIOWrapper(tar.extractfile(member), "utf-8", newline="\n"))


def unpack_weather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weather rows in frames of bounded size, however many archives a batch holds and however large they are."""
    rows = chain.from_iterable(archive_rows(io.BytesIO(content)) for pdf in batches for content in pdf["content"])
    while part := list(islice(rows, FRAME_ROWS)):
        yield pd.DataFrame(part, columns=RAW_WEATHER_SCHEMA.names)


def weather_rows(archives: DataFrame) -> DataFrame:
    """Every data line of every station CSV in every archive, as typed weather rows."""
    ship_package(archives.sparkSession)
    raw = archives.select("content").mapInPandas(unpack_weather, RAW_WEATHER_SCHEMA)
    return raw.select("station", F.try_to_date("date_text", "yyyy-MM-dd").alias("date"),
                      "latitude", "longitude", "name", "temp")


def load_when_empty(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Create the weather table if missing and append the rows only when it holds none."""
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], rows.schema).write.saveAsTable(table)
    if spark.table(table).isEmpty():
        rows.write.mode("append").insertInto(table)
    return spark.table(table)


def station_yearly_mean_temp(weather: DataFrame) -> DataFrame:
    """Mean of non-null temperatures and their count per (station, calendar year)."""
    return weather.groupBy("station", F.year("date").cast("int").alias("year")).agg(
        F.avg("temp").alias("mean_temp"), F.count("temp").alias("readings"))


def weather_archive_ingest_job(spark, root):
    table = "weather_" + work_path(spark, "w").rsplit("/", 1)[-1]
    return load_when_empty(spark, weather_rows(Tables(spark, root).gsod_archives), table)


def station_yearly_mean_temp_job(spark, root):
    return station_yearly_mean_temp(weather_rows(Tables(spark, root).gsod_archives))
