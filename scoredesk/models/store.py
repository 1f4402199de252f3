"""Persist fitted models so that reruns can detect and reuse a matching one."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from scoredesk.sources.files import glob, write_bytes


def get_or_fit_model(
    spark: SparkSession, folder: str, settings: str, fit: Callable[[], PipelineModel]
) -> str:
    """Return the path of the model in ``folder`` matching ``settings``, fitting it if needed.

    A marker file named with a hash of the settings is written last. A model without it was only
    partially saved or was fitted with other settings. Such a model is not overwritten; the new one
    is saved to ``model-2``, ``model-3`` and so on.
    """
    marker = f"_FITTED-{hashlib.sha256(settings.encode()).hexdigest()[:16]}"
    if marker_paths := glob(spark, f"{folder}/model*/{marker}"):
        return marker_paths[0].rpartition("/")[0]
    names = (f"model-{number}" if number > 1 else "model" for number in count(1))
    path = next(
        f"{folder}/{name}" for name in names if not glob(spark, f"{folder}/{name}")
    )
    fit().save(path)
    write_bytes(spark, f"{path}/{marker}", settings.encode())
    return path
