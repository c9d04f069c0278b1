"""Load and save scorecards using the ``scorecards`` and ``scorecard_terms`` tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Row, SparkSession

from loanscope.functions.scorecard import Scorecard, Term
from loanscope.functions.sql import schema_ddl
from loanscope.runtime import create_small_df
from loanscope.sources.tables import TABLE_SCHEMAS, read_table, table_path
from loanscope.sources.workspace import Workspace

# Scorecards are compiled into query expressions. A larger table is implausible for linear models.
MAX_MODEL_ROWS = 100_000

PROMOTED_SCORECARDS_DIR = "promoted_scorecards"


class ScorecardNotFoundError(LookupError):
    """Raised when decisions are requested but no scorecard is available."""


def _collect_model_rows(spark: SparkSession, folder: str, table_name: str) -> list[Row]:
    """Collect either scorecard table to the driver, sorted by id."""
    rows = read_table(spark, folder, table_name).take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(
            f"{table_path(folder, table_name)} has more than {MAX_MODEL_ROWS} rows"
        )
    return sorted(rows)


def load_scorecards(spark: SparkSession, folder: str) -> list[Scorecard]:
    """Load all scorecards saved in ``folder``, oldest first."""
    terms = defaultdict(list)
    for row in _collect_model_rows(spark, folder, "scorecard_terms"):
        terms[row.scorecard_id].append(
            Term(row.feature, row.center, row.spread, row.weight)
        )
    return [
        Scorecard(*row, terms=tuple(terms[row.scorecard_id]))
        for row in _collect_model_rows(spark, folder, "scorecards")
    ]


def _load_promoted_scorecards(workspace: Workspace) -> list[Scorecard]:
    folder = workspace.folder(PROMOTED_SCORECARDS_DIR)
    return (
        load_scorecards(workspace.spark, folder.current().path)
        if folder.exists()
        else []
    )


def load_all_scorecards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> list[Scorecard]:
    """Load the scorecards in the input tables and those promoted in ``out_dir``, oldest first.

    If an id appears in both, the input tables take precedence.
    """
    promoted = _load_promoted_scorecards(Workspace(spark, out_dir)) if out_dir else []
    by_id = {
        card.scorecard_id: card
        for card in [*promoted, *load_scorecards(spark, data_dir)]
    }
    return [by_id[scorecard_id] for scorecard_id in sorted(by_id)]


def load_current_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Scorecard:
    """Load the active scorecard, which is the one with the highest id."""
    scorecards = load_all_scorecards(spark, data_dir, out_dir)
    if not scorecards:
        raise ScorecardNotFoundError(
            f"{table_path(data_dir, 'scorecards')} holds no scorecard to decide with"
        )
    return scorecards[-1]


def save_scorecards(
    spark: SparkSession, scorecards: Sequence[Scorecard], folder: str
) -> None:
    """Write scorecards, with their ordered features and scaling parameters, to a new folder."""
    terms = [(card.scorecard_id, term) for card in scorecards for term in card.terms]
    rows_by_table = {
        "scorecards": [
            (card.scorecard_id, card.name, card.intercept, card.threshold)
            for card in scorecards
        ],
        "scorecard_terms": [
            (term_id, scorecard_id, term.feature, term.center, term.spread, term.weight)
            for term_id, (scorecard_id, term) in enumerate(terms, start=1)
        ],
    }
    for table_name, rows in rows_by_table.items():
        df = create_small_df(spark, rows, schema_ddl(TABLE_SCHEMAS[table_name]))
        df.coalesce(1).write.parquet(table_path(folder, table_name))


def promote_scorecard(workspace: Workspace, scorecard: Scorecard) -> None:
    """Atomically append a scorecard to the promoted scorecards."""
    promoted = [*_load_promoted_scorecards(workspace), scorecard]
    workspace.folder(PROMOTED_SCORECARDS_DIR).publish(
        partial(save_scorecards, workspace.spark, promoted)
    )
