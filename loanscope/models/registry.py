"""Model registry: save and load fitted models by name, including their features and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.sql import text
from loanscope.models.fitting import FittedModel
from loanscope.models.flat_trees import flatten
from loanscope.operators.scoring import decide
from loanscope.reporting import log
from loanscope.runtime import create_small_df
from loanscope.settings import Boosting, Forest
from loanscope.sources.versions import VersionedFolder
from loanscope.sources.workspace import Workspace


class Champion(NamedTuple):
    """The model selected for loan decisions and its rejection probability threshold."""

    model: FittedModel
    threshold: float

    def decide(self, applicants: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, the model name and the decision for each valid applicant."""
        # Always score with Spark ML so fresh and reloaded models round identically at the threshold.
        scored_df = replace(self.model, trees=None).score(applicants, keep)
        with_model_name_df = scored_df.selectExpr(
            "*", f"{text(self.model.name)} AS model_name"
        )
        return decide(with_model_name_df, self.threshold)


class ChampionRecord(NamedTuple):
    """The registry entry for a champion: its model name, saved path and threshold."""

    model_name: str
    path: str
    threshold: float

    def load(self) -> Champion:
        """Load the champion from its saved path."""
        return Champion(
            FittedModel(self.model_name, PipelineModel.load(self.path)), self.threshold
        )


def model_dir_name(model_name: str) -> str:
    """Return the directory name for a model."""
    return model_name.lower().replace(" ", "_")


def _folder(workspace: Workspace, model_name: str) -> VersionedFolder:
    return workspace.folder(f"models/{model_dir_name(model_name)}")


def save_model(
    workspace: Workspace, model: FittedModel, description: str | None = None
) -> str:
    """Save a new model version and return its path. It becomes current only once fully written.

    An optional JSON ``description`` is stored alongside it as ``description.json``.
    """
    folder = _folder(workspace, model.name)
    draft = folder.draft()
    model.chain.save(draft.path)
    if description:
        folder.write_text(draft, "description.json", description)
    path = folder.commit(draft).path
    log.info("saved %s to %s", model.name, path)
    return path


def load_model(workspace: Workspace, model_name: str) -> FittedModel:
    """Load the latest version of a model. It is self-contained and scores raw attributes."""
    path = _folder(workspace, model_name).current().path
    model = FittedModel(model_name, PipelineModel.load(path))
    if model_name not in (Forest.name, Boosting.name):
        return model
    nodes = load_tree_nodes(workspace.spark, path).toArrow()
    return replace(model, trees=flatten(model.learner, nodes))


def save_champion(workspace: Workspace, champion: Champion) -> None:
    """Record a just-saved model as champion. Its version is pinned, so later saves do not affect it."""
    name = champion.model.name
    rows = [(name, _folder(workspace, name).current().number, champion.threshold)]
    schema = "model_name string, version int, threshold double"
    workspace.write_table("champion", create_small_df(workspace.spark, rows, schema))


def load_champion_record(workspace: Workspace) -> ChampionRecord | None:
    """Return the latest record written by ``save_champion``, or None if there is none."""
    if not workspace.folder("champion").exists():
        return None
    name, version_number, threshold = workspace.read_table("champion").first()
    paths_by_version = {
        version.number: version.path for version in _folder(workspace, name).versions()
    }
    return ChampionRecord(name, paths_by_version[version_number], threshold)


def require_champion_record(workspace: Workspace) -> ChampionRecord:
    """Like ``load_champion_record``, but raise ``FileNotFoundError`` if there is no champion."""
    record = load_champion_record(workspace)
    if record is None:
        raise FileNotFoundError(f"no model has been chosen in {workspace.path}")
    return record


def load_champion(workspace: Workspace) -> Champion:
    """Load the exact model version and threshold last recorded as champion."""
    return require_champion_record(workspace).load()


def load_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of a saved forest or boosted model, which Spark ML's Python API does not expose.

    Leaves have -1 for feature and children.
    """
    return spark.read.parquet(f"{path}/stages/*/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.prediction AS prediction",
        "nodeData.split.featureIndex AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "nodeData.leftChild AS left_child",
        "nodeData.rightChild AS right_child",
    )
