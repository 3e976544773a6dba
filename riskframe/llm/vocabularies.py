"""Locate vocabulary files and broadcast them to the executors."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

MAX_VOCABULARY_BYTES = 64 << 20

# Token ids are stored in binary columns as little-endian uint32, the layout that trainers memory-map.
ID_TYPE = "<u4"
ID_BYTES = 4


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def make_worker_loader[T](
    spark: SparkSession, path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Return a loader for tasks that applies ``factory`` to a vocabulary file's text, once per worker process.

    The text is broadcast, so only the driver needs access to the file.
    """
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    broadcast = spark.sparkContext.broadcast(
        {"text": Path(path).read_text(encoding="utf-8")}
    )

    def load():
        # Each worker reuses its copy of a broadcast value across tasks, so the result can be cached there.
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["text"])
        return broadcast.value["built"]

    return load
