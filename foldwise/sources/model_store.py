"""Persistence for fitted preprocessors and workflows.

A saved model consists of JSON metadata (name, input schema and learned values) plus Parquet directories for numeric
arrays and learned tables, such as nearest-neighbour donors or a forest's trees. Executors write and read those
tables, so they can be of any size. Nothing is pickled: loading only instantiates this package's own dataclasses.
"""

from __future__ import annotations

import dataclasses
import importlib
import json
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.sources.tables import create_local_table
from foldwise.sources.versions import (
    find_latest_version,
    create_writer_with_marker,
    get_next_version_path,
)

FORMAT_VERSION = 2
_PACKAGE = __name__.partition(".")[0]
_SUCCESS_MARKER = "description/_SUCCESS"
_ARRAYS_SCHEMA = "position int, bytes binary"


def save_model(spark: SparkSession, model: Any, location: str, name: str) -> str:
    """Save ``model`` as a new version at ``location`` and return that version's path."""
    serializer = _ModelSerializer(get_next_version_path(spark, location))
    metadata = json.dumps(
        {"format": FORMAT_VERSION, "name": name, "model": serializer.describe(model)}
    )
    create_local_table(
        spark, enumerate(serializer.arrays), _ARRAYS_SCHEMA
    ).write.parquet(f"{serializer.path}/arrays")
    # Write the metadata last, because its _SUCCESS marker commits the version.
    create_writer_with_marker(
        create_local_table(spark, [(metadata,)], "value string")
    ).text(f"{serializer.path}/description")
    return serializer.path


def has_model(spark: SparkSession, location: str) -> bool:
    return find_latest_version(spark, location, _SUCCESS_MARKER) is not None


def load_model(spark: SparkSession, location: str) -> Any:
    """Load the latest model saved at ``location``. The training data is not required."""
    path = find_latest_version(spark, location, _SUCCESS_MARKER)
    if path is None:
        raise FileNotFoundError(f"No model is stored at {location}.")
    metadata = json.loads(spark.read.text(f"{path}/description").first().value)
    if metadata["format"] != FORMAT_VERSION:
        raise ValueError(
            f"{path} has format {metadata['format']}; this version reads format {FORMAT_VERSION}."
        )
    arrays = dict(spark.read.schema(_ARRAYS_SCHEMA).parquet(f"{path}/arrays").collect())

    def deserialize(node: Any) -> Any:
        if isinstance(node, list):
            return [deserialize(item) for item in node]
        if not isinstance(node, dict):
            return node
        if "entries" in node:
            return {key: deserialize(value) for key, value in node["entries"]}
        if "array" in node:
            return np.frombuffer(arrays[node["array"]], node["type"]).reshape(
                node["shape"]
            )
        if "table" in node:
            return spark.read.parquet(f"{path}/{node['table']}")
        return _resolve_package_dataclass(node["class"])(
            **{field: deserialize(value) for field, value in node["fields"].items()}
        )

    return deserialize(metadata["model"])


@dataclasses.dataclass
class _ModelSerializer:
    """Converts a model to JSON-serializable values, writing its DataFrames to Parquet and buffering its arrays."""

    path: str
    arrays: list[bytes] = dataclasses.field(default_factory=list)
    n_tables: int = 0

    def describe(self, value: Any) -> Any:
        if isinstance(value, DataFrame):
            self.n_tables += 1
            value.write.parquet(f"{self.path}/table-{self.n_tables}")
            return {"table": f"table-{self.n_tables}"}
        if isinstance(value, np.ndarray):
            self.arrays.append(value.tobytes())
            return {
                "array": len(self.arrays) - 1,
                "type": value.dtype.str,
                "shape": value.shape,
            }
        if dataclasses.is_dataclass(value):
            fields = {
                f.name: self.describe(getattr(value, f.name))
                for f in dataclasses.fields(value)
            }
            return {
                "class": f"{type(value).__module__}.{type(value).__name__}",
                "fields": fields,
            }
        if isinstance(value, dict):
            return {
                "entries": [
                    [self.describe(key), self.describe(item)]
                    for key, item in value.items()
                ]
            }
        if isinstance(value, (list, tuple, range)):
            return [self.describe(item) for item in value]
        return value.item() if isinstance(value, np.generic) else value


def _resolve_package_dataclass(qualified_name: str) -> type:
    module_name, _, class_name = qualified_name.rpartition(".")
    cls = (
        getattr(importlib.import_module(module_name), class_name, None)
        if module_name.startswith(f"{_PACKAGE}.")
        else None
    )
    if not (dataclasses.is_dataclass(cls) and cls.__module__ == module_name):
        raise ValueError(f"A stored model may not refer to {qualified_name}.")
    return cls
