"""Versioned JSON manifests that list the data directories of each table in a store."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from footfall.sources import files


@dataclass
class Manifest:
    """One version of a store: each table's data directories (``folders``) and job progress (``positions``)."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    positions: dict[str, int | str] = field(default_factory=dict)


def latest_manifest(spark: SparkSession, store_path: str) -> Manifest:
    """Return the latest published manifest, or an empty one if there is none.

    Versions are contiguous, so an exponential search finds the latest without listing the directory.
    """

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _path(store_path, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    return (
        Manifest(**json.loads(files.read_text(spark, _path(store_path, version))))
        if version
        else Manifest()
    )


def publish_manifest(spark: SparkSession, store_path: str, manifest: Manifest) -> None:
    """Commit ``manifest`` as the store's current state. Raises ``FileExistsError`` if its version already exists."""
    files.write_text_atomically(
        spark,
        _path(store_path, manifest.version),
        json.dumps(asdict(manifest), indent=1),
    )


def _path(store_path: str, version: int) -> str:
    return f"{store_path}/manifests/{version:012d}.json"
