"""Candidate search over untyped documents, with each stage materialized as a table."""

from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns
from cohortrank.functions.text import DECIMAL, INTEGER, number_or_null
from cohortrank.functions.woba import EVENTS
from cohortrank.jobs.search import publish_candidates
from cohortrank.plans import documents
from cohortrank.plans.ballots import inducted_players
from cohortrank.rules import DOCUMENT_RULES, CandidateRules
from cohortrank.sources.schemas import DATASET_SCHEMAS, column_name
from cohortrank.sources.tables import Records
from cohortrank.sources.weights import deduplicate_weights
from cohortrank.storage.warehouse import Warehouse


def read_loaded_documents(
    warehouse: Warehouse, *, allow_unreadable_weights: bool = False
) -> Records:
    """Read the tables written by :func:`cohortrank.jobs.loading.load_documents` as search inputs.

    Normalizes column names and casts weights and ballot years to numbers; counts remain strings.
    The tables may have been loaded by an earlier session. Conflicting weight rows raise an error,
    as does a season with only unparsable rows unless ``allow_unreadable_weights`` is set.
    """
    tables = map(warehouse.reopen, DATASET_SCHEMAS)
    raw_records = Records(
        *(table.toDF(*map(column_name, table.columns)) for table in tables)
    )
    year_columns = named_columns(yearid=number_or_null("yearid", INTEGER, "BIGINT"))
    weight_columns = named_columns(
        **{name: number_or_null(name, DECIMAL, "DOUBLE") for name in EVENTS}
    )
    typed_weights = raw_records.weights.select(*year_columns, *weight_columns)
    return raw_records._replace(
        weights=deduplicate_weights(
            typed_weights, allow_unreadable=allow_unreadable_weights
        ),
        ballots=raw_records.ballots.select(
            "playerid", *year_columns, "inducted", "category"
        ),
    )


def search_documents(
    records: Records,
    *,
    warehouse: Warehouse,
    output: str,
    rules: CandidateRules = DOCUMENT_RULES,
    single_file: bool = True,
) -> DataFrame:
    """Search records with string-typed batting and appearances, and publish the candidates as CSV.

    Saves ``inducted_players``, ``player_position`` and ``career_woba``, builds ``player_stats``
    from them, and selects the candidates from that table. Every run rebuilds all four tables, so
    stale data from an earlier run cannot affect the result.
    """
    stages = {
        "career_woba": documents.career_woba(records.batting, records.weights),
        "player_position": documents.player_position(records.appearances, rules),
        "inducted_players": inducted_players(records.ballots),
    }
    careers, positions, inductees = warehouse.save_all(stages).values()
    stats = warehouse.save(
        "player_stats", documents.player_stats(careers, positions, inductees)
    )
    candidates = documents.find_candidates(stats, rules)
    return publish_candidates(candidates, output, rules, single_file=single_file)
