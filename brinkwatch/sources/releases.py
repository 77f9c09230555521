"""Versioned releases of published scores, exactly one of which is served at a time.

A release is an immutable output directory containing all scores, explanations and the models that produced them.
It goes live atomically when its last file, the serving marker, is written. If a run fails before that,
the previous release continues to be served.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from brinkwatch.functions.sql import literal
from brinkwatch.learning.model import load_model
from brinkwatch.operators.explanations import latest_explanations, with_scores
from brinkwatch.sources import files
from brinkwatch.sources.workspace import Workspace

_SERVING_MARKER = "_SERVING"


@dataclass(frozen=True)
class Release:
    """A release's tables and the name of the model that produced its scores."""

    stored: Workspace
    model_name: str

    def model_rows(self) -> DataFrame:
        """Return the rows of the model that produced this release's scores."""
        return self.stored.contenders.read().where(
            f"model_name = {literal(self.model_name)}"
        )


class ReleaseStore:
    """Manages the releases in a workspace. Concurrent publishing is not supported."""

    def __init__(self, workspace: Workspace) -> None:
        self._spark = workspace.spark
        self._folder = f"{workspace.folder}/releases"

    def serving(self) -> Release | None:
        """Return the latest complete release, or ``None`` if there is none."""
        for version in sorted(self._numbers(), reverse=True):
            release_dir = f"{self._folder}/{version}"
            if (
                marker := files.read_marker(
                    self._spark, f"{release_dir}/{_SERVING_MARKER}"
                )
            ).endswith("\n"):
                return Release(Workspace(self._spark, release_dir), json.loads(marker))
        return None

    def publish(
        self,
        features: DataFrame,
        models: DataFrame,
        model_name: str,
        fallback: DataFrame | None,
        comparison: DataFrame | None = None,
    ) -> Release:
        """Score ``features`` with the named model and publish a new release. ``fallback`` is the model to roll back to."""
        workspace = Workspace(
            self._spark, f"{self._folder}/{max(self._numbers(), default=0) + 1}"
        )
        model = load_model(workspace.contenders.store(models), model_name)
        for table, df in (
            (workspace.fallback_model, fallback),
            (workspace.comparison, comparison),
        ):
            if df is not None:
                table.write(df)
        scores = with_scores(features, model).selectExpr(
            "*", f"{literal(model_name)} AS model_name"
        )
        workspace.scores.write(scores, grouped=True)
        workspace.explanations.write(latest_explanations(workspace.scores.read()))
        files.write_marker(
            self._spark,
            f"{workspace.folder}/{_SERVING_MARKER}",
            f"{json.dumps(model_name)}\n",
        )
        return Release(workspace, model_name)

    def roll_back(self, features: DataFrame) -> Release:
        """Publish a new release using the most recently replaced model. A second rollback undoes the first."""
        current_release = self.serving()
        if (
            current_release is None
            or (fallback := current_release.stored.fallback_model.read_optional())
            is None
        ):
            raise LookupError(
                "No model has been replaced, so there is none to roll back to"
            )
        return self.publish(
            features,
            fallback,
            fallback.first().model_name,
            current_release.model_rows(),
        )

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in files.names(self._spark, self._folder)
            if name.isdecimal()
        ]
