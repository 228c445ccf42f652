"""Reading the text tables and staging intermediate results in the shared folder."""

from __future__ import annotations

import gc
import os
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quantlane.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing uses yet."""
    return f"{shared_dir(spark)}/quantlane/llm/{name}-{uuid.uuid4().hex}"


#: Folders that `staged` has written for the innermost running operator marked `tidy`.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def staged(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to a new folder under the shared folder and read back.

    Cuts the lineage: later steps read the files, also after an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    if _made.get() is not None:
        _made.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Makes an operator stage its result and then remove the tables that its own steps staged."""
    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        made: list[str] = []
        token = _made.set(made)
        try:
            result = staged(operator(*args, **kwargs), operator.__name__.strip("_"))
            kept = made.pop()
        finally:
            _made.reset(token)
            _remove(made)
        if _made.get() is not None:
            _made.get().append(kept)
        return result

    return run


def discard(*names: str) -> None:
    """Remove the tables that the running `tidy` operator has staged under some names and needs no more.

    The shuffle files of finished steps go too, also without names.
    """
    made = _made.get() or []
    done = [x for x in made if os.path.basename(x).rpartition("-")[0] in names]
    made[:] = [x for x in made if x not in done]
    _remove(done)


def _remove(folders: list[str]) -> None:
    """Remove folders that this run has made, on whatever store they lie."""
    jvm, context = SparkSession.getActiveSession()._jvm, SparkSession.getActiveSession().sparkContext
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    # Spark removes the shuffle files of finished steps when their plans are collected as garbage, here first and then
    # in Java.
    gc.collect()
    jvm.System.gc()


def unused_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added as long as the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
