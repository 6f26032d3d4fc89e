"""Versioned warehouse storage for fitted models and their evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Protocol

from threadtally.sources.warehouse import Warehouse
from threadtally.storage import Folder, VersionedFolder

_LOG = logging.getLogger(__name__)
_METRICS_FILE = "metrics.json"


class Model(Protocol):
    """A fitted model that can be saved to a new directory."""

    def save(self, path: str) -> None: ...


def save_model(
    warehouse: Warehouse, name: str, model: Model, metrics: Mapping[str, float | None]
) -> None:
    """Save a new version of a model with its metrics. Earlier versions are retained."""
    with _model_versions(warehouse, name).adding(json.dumps(metrics)) as version:
        model.save(f"{version.uri}/pipeline")
    _LOG.info("Saved %s to %s with %s", name, version.uri, metrics)


def model_path(warehouse: Warehouse, name: str) -> str:
    """Return the path of the latest version of a model."""
    return f"{_get_latest_version(warehouse, name).uri}/pipeline"


def load_metrics(warehouse: Warehouse, name: str) -> dict[str, float | None]:
    """Load the evaluation metrics for the latest version of a model."""
    return json.loads(_get_latest_version(warehouse, name).read_note(_METRICS_FILE))


def _model_versions(warehouse: Warehouse, name: str) -> VersionedFolder:
    return VersionedFolder(warehouse.folder / "_models" / name, _METRICS_FILE)


def _get_latest_version(warehouse: Warehouse, name: str) -> Folder:
    if not (version := _model_versions(warehouse, name).newest()):
        raise FileNotFoundError(
            f"No model {name!r} has been saved in {warehouse.folder.uri}"
        )
    return version
