"""A folder of saved models addressed by model URI.

A registry row names its artifact by ``model_uri``.  The store maps each URI to
a sub-folder of its root, so a batch job can load every distinct model it
needs once and score all rows that resolve to it.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from cairn.sources.tables import path_exists


class ModelStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path_for(self, model_uri: str) -> str:
        safe = re.sub(r"[^A-Za-z0-9._-]+", "_", model_uri).strip("_")
        return f"{self.root}/{safe}"

    def has(self, spark: SparkSession, model_uri: str) -> bool:
        return path_exists(spark, self.path_for(model_uri))
