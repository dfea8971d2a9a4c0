"""Saving and loading fitted models.

A model is any nested structure of this package's dataclasses, containers, primitives and NumPy arrays. It is
stored as a small Parquet table with one JSON metadata row and one row per array. Nothing is pickled, so loading a
model never executes untrusted code. State that grows with the data is held in DataFrames, written under `_tables`.
"""

import dataclasses
import importlib
import io
import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.runtime import create_small_df

_SCHEMA = "part int, content binary"
_METADATA_PART = -1
# Keep row groups small: a single value can be megabytes, and a reader may load a whole row group at once.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


def save_model(
    spark: SparkSession, model: object, path: str, mode: str = "errorifexists"
) -> None:
    arrays, tables = [], []
    metadata = json.dumps(_serialize_value(model, arrays, tables)).encode()
    parts_df = create_small_df(
        spark, [(_METADATA_PART, metadata), *enumerate(arrays)], _SCHEMA
    )
    parts_df.coalesce(1).write.mode(mode).parquet(path)
    for i, table in enumerate(tables):
        table.write.options(**_ROW_GROUP_OPTIONS).parquet(f"{path}/_tables/{i}")


def load_model(spark: SparkSession, path: str):
    parts = dict(spark.read.schema(_SCHEMA).parquet(path).collect())
    return _deserialize_value(
        json.loads(parts[_METADATA_PART]),
        parts,
        lambda i: spark.read.parquet(f"{path}/_tables/{i}"),
    )


def _serialize_value(value, arrays: list[bytes], tables: list[DataFrame]):
    if isinstance(value, DataFrame):
        tables.append(value)
        return {"table": len(tables) - 1}
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        arrays.append(buffer.getvalue())
        return {"array": len(arrays) - 1}
    if dataclasses.is_dataclass(value):
        fields = {
            f.name: _serialize_value(getattr(value, f.name), arrays, tables)
            for f in dataclasses.fields(value)
        }
        return {
            "module": type(value).__module__,
            "class": type(value).__name__,
            "fields": fields,
        }
    if isinstance(value, dict):
        return {"entries": _serialize_value(list(value.items()), arrays, tables)}
    if isinstance(value, list | tuple):
        return [_serialize_value(item, arrays, tables) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def _deserialize_value(
    metadata, parts: dict[int, bytes], read_table: Callable[[int], DataFrame]
):
    if isinstance(metadata, list):
        return tuple(_deserialize_value(item, parts, read_table) for item in metadata)
    if not isinstance(metadata, dict):
        return metadata
    if "array" in metadata:
        return np.load(io.BytesIO(parts[metadata["array"]]), allow_pickle=False)
    if "table" in metadata:
        return read_table(metadata["table"])
    if "entries" in metadata:
        return dict(_deserialize_value(metadata["entries"], parts, read_table))
    fields = {
        name: _deserialize_value(value, parts, read_table)
        for name, value in metadata["fields"].items()
    }
    return _resolve_model_class(metadata["module"], metadata["class"])(**fields)


def _resolve_model_class(module: str, name: str) -> type:
    if module.startswith(
        ("foldwise.models.", "foldwise.features.", "foldwise.operators.")
    ):
        model_class = getattr(importlib.import_module(module), name, None)
        if dataclasses.is_dataclass(model_class):
            return model_class
    raise ValueError(f"{module}.{name} is not a model class")
