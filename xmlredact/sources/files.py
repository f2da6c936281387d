"""Listing folders of files, whatever their names.

Spark's file sources skip names that start with ``_`` or ``.`` even when given
explicitly; pushes can be named like that, so listing goes through ``pyarrow.fs``.
The driver lists only the top folder; sub-folders are listed in parallel by tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlredact.sources import fs as xfs

LISTING_SCHEMA = "path string, name string, length bigint, modified_at timestamp"


def _rows(infos, prefix: str) -> list[tuple]:
    return [
        (prefix + i.path, i.base_name, i.size, i.mtime)
        for i in infos
        if i.type == pafs.FileType.File
    ]


def _list_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for d in pdf["dir"]:
            fs, p = xfs.resolve(d)
            infos = fs.get_file_info(pafs.FileSelector(p, recursive=True))
            rows = _rows(infos, xfs.prefix_of(d))
            if rows:
                yield pd.DataFrame(rows, columns=["path", "name", "length", "modified_at"])


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """One row per file: ``path`` (URI), ``name``, ``length`` and ``modified_at``.

    With ``recursive=False`` only files directly in ``folder`` are listed.
    """
    root = xfs.as_uri(folder)
    fs, p = xfs.resolve(root)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    prefix = xfs.prefix_of(root)
    top = spark.createDataFrame(_rows(infos, prefix), LISTING_SCHEMA)
    dirs = [prefix + i.path for i in infos if i.type == pafs.FileType.Directory]
    if not recursive or not dirs:
        return top
    sub = (
        spark.createDataFrame([(d,) for d in dirs], "dir string")
        .repartition(max(1, min(len(dirs), spark.sparkContext.defaultParallelism)))
        .mapInPandas(_list_trees, LISTING_SCHEMA)
    )
    return top.unionByName(sub)


def pattern_regex(pattern: str) -> str:
    """A path pattern as a regular expression.

    ``*`` stands for any characters but ``/``, ``?`` for one, ``{a,b}`` for one of the texts listed.
    """
    out, depth = "", 0
    for c in pattern:
        if c in "*?":
            out += "[^/]*" if c == "*" else "[^/]"
        elif c == "{":
            out, depth = out + "(?:", depth + 1
        elif c == "," and depth:
            out += "|"
        elif c == "}" and depth:
            out, depth = out + ")", depth - 1
        else:
            out += re.escape(c)
    return out


def match_files(spark: SparkSession, patterns: Iterable[str], inside: bool = False) -> DataFrame:
    """The files whose whole path matches any of ``patterns``, each once, as ``list_files`` gives them.

    With ``inside``, a pattern that matches a folder stands for all files below it.
    """
    by_folder: dict[str, list[str]] = {}
    for pattern in patterns:
        fixed = re.split(r"[*?{]", pattern, maxsplit=1)[0]
        folder, slash, _ = fixed.rpartition("/")
        root = xfs.as_uri(folder or slash or ".").rstrip("/")
        by_folder.setdefault(root, []).append(pattern_regex(pattern[len(folder + slash) :]))
    if not by_folder:
        return spark.createDataFrame([], LISTING_SCHEMA)
    end = "(?:/.*)?" if inside else ""
    found = [
        list_files(spark, root, recursive=True).filter(F.col("path").rlike(f"(?s)\\A{re.escape(root)}/(?:{'|'.join(rest)}){end}\\z"))
        for root, rest in by_folder.items()
    ]
    return reduce(DataFrame.unionByName, found).dropDuplicates(["path"])


def select_archives(files: DataFrame, suffix: str = ".zip") -> DataFrame:
    """Keep files whose name ends in ``suffix`` exactly (case-sensitive)."""
    return files.filter(F.col("name").endswith(suffix))
