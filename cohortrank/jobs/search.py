"""Candidate search jobs for file inputs: clean CSV, raw deliveries, exports and mixed text."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, concat_ws, expr, sort_array

from cohortrank.concurrency import run_concurrently
from cohortrank.functions.columns import literal
from cohortrank.jobs.loading import load_exports, load_typed
from cohortrank.plans.candidates import find_candidates
from cohortrank.plans.lines import format_candidates, build_players_from_lines
from cohortrank.plans.players import POSITION, player_careers, player_stats
from cohortrank.rules import MAIN_RULES, CandidateRules
from cohortrank.sources.csv_files import read_csv, read_csv_records
from cohortrank.sources.schemas import BALLOTS_SCHEMA, DATASET_SCHEMAS, WEIGHTS_SCHEMA
from cohortrank.sources.stat_lines import read_stat_lines, split_records_and_rejects
from cohortrank.sources.tables import Records
from cohortrank.sources.weights import deduplicate_weights
from cohortrank.storage.files import FileSystem
from cohortrank.storage.reports import write_csv_report
from cohortrank.storage.warehouse import Warehouse
from cohortrank.storage.workspace import checkpoint_with_count

log = logging.getLogger(__name__)


def publish_candidates(
    candidates: DataFrame,
    output: str,
    rules: CandidateRules,
    *,
    single_file: bool = True,
) -> DataFrame:
    """Write candidates as CSV, sorted by the rules' position order and by ID, and return them."""
    header = {
        **{column: column for column in candidates.columns},
        "playerid": "playerID",
    }
    positions = ", ".join(literal(label) for label in rules.positions)
    sort_keys = [expr(f"array_position(array({positions}), {POSITION})"), "playerid"]
    candidates, count = checkpoint_with_count(candidates)
    write_csv_report(
        candidates, output, header=header, order=sort_keys, single_file=single_file
    )
    if count:
        log.info("Wrote %d candidates to %s", count, output)
    else:
        log.warning("Found no candidates; %s holds only the header", output)
    return candidates


def search_csv(
    spark: SparkSession,
    *,
    weights: str,
    ballots: str,
    batting: str,
    appearances: str,
    output: str,
    rules: CandidateRules = MAIN_RULES,
    multiline_notes: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Search four CSV inputs, publish the candidates as CSV and return them.

    Also registers the temporary views ``woba``, ``halloffame``, ``batting``, ``appearances`` and
    ``player_stats``.
    """
    records = read_csv_records(
        spark,
        weights=weights,
        ballots=ballots,
        batting=batting,
        appearances=appearances,
        multiline_notes=multiline_notes,
    )
    players = player_careers(records, rules)
    records.create_views()
    player_stats(players).createOrReplaceTempView("player_stats")
    candidates = find_candidates(players, rules)
    return publish_candidates(candidates, output, rules, single_file=single_file)


def search_delivery(
    delivery: DataFrame,
    weights: DataFrame,
    *,
    warehouse: Warehouse,
    output: str,
    rules: CandidateRules = MAIN_RULES,
    single_file: bool = True,
) -> DataFrame:
    """Search a raw delivery, writing invalid lines to the warehouse's ``quarantine`` table."""
    datasets = ("halloffame", "batting", "appearances")
    load_typed(delivery, warehouse, datasets)
    players = player_careers(Records(weights, *map(warehouse.table, datasets)), rules)
    candidates = find_candidates(players, rules)
    return publish_candidates(candidates, output, rules, single_file=single_file)


def search_exports(
    delivery: DataFrame,
    *,
    warehouse: Warehouse,
    output: str,
    rules: CandidateRules = MAIN_RULES,
    single_file: bool = True,
) -> DataFrame:
    """Search four datasets exported by DataFrame tools, including the weights.

    Writes the typed tables, ``inferred_types``, ``quarantine`` and ``skipped_lines`` to the
    warehouse. These exports contain reissued weights, so each season uses its last parsable line,
    ordered by file name and line number. Logs a warning listing the seasons with conflicting or
    only unparsable lines.
    """
    types_by_dataset = load_exports(delivery, warehouse).groupBy("dataset")
    column_types = sort_array(
        collect_list(concat_ws(" ", "column_name", "inferred_type"))
    )
    for dataset, columns in sorted(types_by_dataset.agg(column_types).collect()):
        log.info("Columns of %s: %s", dataset, ", ".join(columns))
    raw_weights, *fact_tables = map(warehouse.table, DATASET_SCHEMAS)
    weights = deduplicate_weights(
        raw_weights, latest_by=["file_name", "line_no"], allow_unreadable=True
    )
    candidates = find_candidates(
        player_careers(Records(weights, *fact_tables), rules), rules
    )
    return publish_candidates(candidates, output, rules, single_file=single_file)


def search_text_lines(
    spark: SparkSession,
    *,
    lines: str | list[str],
    weights: str,
    ballots: str,
    output: str,
    rules: CandidateRules = MAIN_RULES,
    multiline_notes: bool = False,
) -> DataFrame:
    """Search mixed text lines, with weights and ballots from CSV, and return the candidates.

    Writes the formatted candidates as text to ``<output>/candidates``, and unparsable input lines
    with their source file and rejection reason to ``<output>/rejected``. Both outputs are staged
    and moved into place once both are complete. Outputs of an earlier run remain in ``<output>``
    under names prefixed with ``_replaced``.
    """
    records, rejected = split_records_and_rejects(read_stat_lines(spark, lines))
    fs = FileSystem(spark, output)

    def write_rejects(folder: str) -> None:
        rejected.write.parquet(f"{folder}/rejected")

    def write_candidates(folder: str) -> DataFrame:
        ballots_df = read_csv(spark, ballots, BALLOTS_SCHEMA, multiline=multiline_notes)
        players = build_players_from_lines(
            records, ballots_df, read_csv(spark, weights, WEIGHTS_SCHEMA), rules
        )
        candidates = format_candidates(players, rules)
        candidates.select("line").write.text(f"{folder}/candidates")
        return candidates

    with fs.staging_folder(beside=f"{output}/candidates") as staging:
        steps = [partial(step, staging) for step in (write_candidates, write_rejects)]
        candidates, _ = run_concurrently(spark, steps)
        for name in ("rejected", "candidates"):
            fs.replace_folder(f"{staging}/{name}", f"{output}/{name}")
    return candidates
