"""Full refreshes of the warehouse, layer by layer or all at once.

Each is one ``Load``: readers keep the previous snapshot until every table is written.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from starloom.clock import Clock
from starloom.functions.columns import total
from starloom.operators.rows import union_all
from starloom.plans import gold, silver
from starloom.plans.bronze import write_quarantine, store_raw_table
from starloom.plans.gold import FACT_SALES
from starloom.plans.layers import (
    DIMENSION_INPUTS,
    STAR_INPUTS,
    Layers,
    StoredLayers,
    build_dimension,
    stale_inputs,
)
from starloom.plans.loads import Load, SourceLoadIds
from starloom.plans.silver import Rules
from starloom.quality.suites import run_all_checks
from starloom.session import run_concurrently
from starloom.sources.filesystem import Folder
from starloom.sources.schemas import EXTRACT_SCHEMAS, SALES
from starloom.sources.sizes import fingerprint_input_files
from starloom.sources.warehouse import Warehouse

TableSource = Callable[[str], DataFrame]

# The names under which the resumable loads are audited and record their progress.
REFINE_JOB = "refine_layers"
BUILD_JOB = "build_warehouse"

# The column that holds a line's amount, in each table that has one.
_AMOUNT_COLUMNS = {
    f"bronze.{SALES}": "sls_sales",
    f"silver.{SALES}": "sls_sales",
    f"gold.{FACT_SALES}": "sales_amount",
}


def store_cleansed_table(
    load: Load, bronze: TableSource, table: str, rules: Rules = Rules()
) -> DataFrame:
    """Store a cleansed table, stamped with the load's run time."""
    raw = bronze(table)
    cleansed = partial(silver.cleanse, table, raw, load.clock, rules)
    return load.store(
        f"silver.{table}", cleansed, {"files": fingerprint_input_files(raw)}, read=raw
    )


def write_silver(
    load: Load,
    bronze: TableSource,
    tables: Sequence[str] = tuple(EXTRACT_SCHEMAS),
    rules: Rules = Rules(),
) -> None:
    """Store cleansed tables side by side."""
    run_concurrently(
        load.warehouse.spark,
        partial(store_cleansed_table, load, bronze, rules=rules),
        tables,
    )


def write_gold(
    load: Load, source: Layers | TableSource, unchanged: Collection[str] = ()
) -> None:
    """Store the dimensions, except those that are ``unchanged``, and then the fact with their keys.

    ``source`` has the cleansed tables, or is a function that stores them in this load. Each is fetched
    once, where it is needed, so the dimensions are built while the much larger sales are being written.
    """
    spark = load.warehouse.spark
    cleansed = source.settled if isinstance(source, Layers) else source

    def sources(name: str) -> SourceLoadIds:
        return (
            _get_layer_load_ids(source, name)
            if isinstance(source, Layers)
            else get_source_load_ids(load, name)
        )

    def prepare(name: str) -> DataFrame:
        if name == SALES:
            return cleansed(name)
        if name in unchanged:
            return load.warehouse.table(f"gold.{name}")
        inputs = dict(
            zip(
                DIMENSION_INPUTS[name],
                run_concurrently(spark, cleansed, DIMENSION_INPUTS[name]),
            )
        )
        return load.store(
            f"gold.{name}",
            partial(build_dimension, spark, name, inputs.get),
            sources(name),
        )

    sales, customers, products = run_concurrently(
        spark, prepare, [SALES, *DIMENSION_INPUTS]
    )
    load.store(
        f"gold.{FACT_SALES}",
        partial(gold.fact_sales, sales, products, customers),
        sources(FACT_SALES),
    )
    rekey_streamed_facts(load)


def write_silver_and_gold(
    load: Load, bronze: TableSource, rules: Rules = Rules()
) -> None:
    """Store the six cleansed tables and the star that is built from them."""
    write_gold(load, partial(store_cleansed_table, load, bronze, rules=rules))


def get_source_load_ids(load: Load, name: str) -> SourceLoadIds:
    """The load ids of the cleansed tables behind a table of the star, as this load has stored them."""
    return {
        table: load.outcome(f"silver.{table}").version.load_id
        for table in STAR_INPUTS[name]
    }


def _get_layer_load_ids(layers: Layers, name: str) -> SourceLoadIds:
    return {table: layers.load_id(table) for table in STAR_INPUTS[name]}


def rekey_streamed_facts(load: Load) -> None:
    """Give the facts that a stream has appended the keys of the dimensions that this load publishes."""
    warehouse = load.warehouse
    snapshot = load.warehouse.snapshot()
    if gold.STREAMED_LINES not in snapshot:
        return
    stored = {name: load.outcome(f"gold.{name}") for name in DIMENSION_INPUTS}
    dimensions = {
        name: new.version if new else snapshot[f"gold.{name}"]
        for name, new in stored.items()
    }
    customers, products = map(warehouse.read, dimensions.values())
    facts = gold.fact_sales(
        warehouse.table(gold.STREAMED_LINES), products, customers, keep=["batch_no"]
    )
    version = replace(
        warehouse.write(gold.STREAMED_FACTS, facts),
        last_batch=snapshot[gold.STREAMED_LINES].last_batch,
    )
    inputs = dimensions | {"lines": snapshot[gold.STREAMED_LINES]}
    load.include(
        gold.STREAMED_FACTS,
        version,
        {name: table.load_id for name, table in inputs.items()},
    )


def refresh_bronze(
    warehouse: Warehouse, delivery: str, clock: Clock, max_rejects: int | None = None
) -> DataFrame:
    """Replace the six raw tables from a folder of extract files. Returns the audit rows."""
    with Load(warehouse, "load_bronze", clock) as load:
        run_concurrently(
            warehouse.spark,
            partial(store_raw_table, load, delivery, max_rejects=max_rejects),
            EXTRACT_SCHEMAS,
        )
        write_quarantine(load)
    return load.report()


def copy_bronze(warehouse: Warehouse, raw: TableSource, clock: Clock) -> DataFrame:
    """Replace the six raw tables from a source that is already typed. Returns the audit rows."""
    with Load(warehouse, "load_bronze", clock) as load:
        run_concurrently(
            warehouse.spark,
            lambda table: load.store(f"bronze.{table}", partial(raw, table)),
            EXTRACT_SCHEMAS,
        )
    return load.report()


def refresh_silver(
    warehouse: Warehouse,
    clock: Clock,
    bronze: TableSource | None = None,
    rules: Rules = Rules(),
    tables: Sequence[str] = tuple(EXTRACT_SCHEMAS),
) -> DataFrame:
    """Replace cleansed tables, by default from the warehouse's own raw layer. Returns the audit rows.

    A star that was built from the earlier ones is stale from then on, until ``refresh_stale_gold``.
    """
    with Load(warehouse, "load_silver", clock).pin(**asdict(rules)) as load:
        write_silver(
            load, bronze or StoredLayers(warehouse, clock).bronze, tables, rules
        )
    return load.report()


def refresh_gold(
    warehouse: Warehouse, clock: Clock, source: Layers | None = None
) -> DataFrame:
    """Replace the star and its views, by default from the warehouse's own cleansed layer. Returns the audit rows."""
    with Load(warehouse, "load_gold", clock) as load:
        write_gold(load, source or StoredLayers(warehouse, clock))
    return load.report()


def refresh_stale_gold(warehouse: Warehouse, clock: Clock) -> dict[str, list[str]]:
    """Rebuild the tables of the star whose cleansed inputs were loaded since. Returns those inputs of each table."""
    snapshot = warehouse.snapshot()
    stale = {name: stale_inputs(snapshot, name) for name in STAR_INPUTS}
    with Load(warehouse, "refresh_stale_gold", clock) as load:
        if any(stale.values()):
            write_gold(
                load,
                StoredLayers(warehouse, clock),
                unchanged=[name for name in stale if not stale[name]],
            )
    return stale


def refresh_dimension(warehouse: Warehouse, source: Layers, name: str) -> DataFrame:
    """Replace a dimension and its view from the cleansed tables of ``source``, and return it.

    Keys can shift. So if the warehouse has a fact that holds the old ones, the whole star is replaced.
    """
    if warehouse.snapshot().keys() & {f"gold.{FACT_SALES}", gold.STREAMED_FACTS}:
        refresh_gold(warehouse, source.clock, source)
    else:
        version = warehouse.write(
            f"gold.{name}", build_dimension(warehouse.spark, name, source.settled)
        )
        warehouse.publish_with_views(
            {
                f"gold.{name}": replace(
                    version, sources=_get_layer_load_ids(source, name)
                )
            }
        )
    return warehouse.table(f"gold.{name}")


def run_silver_and_gold_load(
    load: Load, bronze: TableSource, rules: Rules = Rules()
) -> DataFrame:
    """Run a new or resumed load of silver and gold, published together. Returns the audit rows."""
    with load.pin(**asdict(rules)):
        write_silver_and_gold(load, bronze, rules)
    return load.report()


def refresh_silver_and_gold(
    warehouse: Warehouse, clock: Clock, rules: Rules = Rules()
) -> DataFrame:
    """Replace silver and gold together from the warehouse's own raw layer. Returns the audit rows."""
    return run_silver_and_gold_load(
        Load(warehouse, REFINE_JOB, clock), StoredLayers(warehouse, clock).bronze, rules
    )


def build(
    load: Load, delivery: str, max_rejects: int | None = None, rules: Rules = Rules()
) -> DataFrame:
    """Run a new or resumed load of all three layers from extract files, and then every check.

    Returns the rows and revenue of each table and the violations of each check. Violations do not
    stop the build: the data is published as delivered, and the findings are stored beside it.
    """
    warehouse = load.warehouse
    with load.pin(delivery=Folder(warehouse.spark, delivery).path, **asdict(rules)):
        write_silver_and_gold(
            load,
            partial(store_raw_table, load, delivery, max_rejects=max_rejects),
            rules,
        )
        write_quarantine(load)
    checks = run_all_checks(StoredLayers(warehouse, load.clock), warehouse).select(
        lit("check").alias("layer"),
        col("check_name").alias("object_name"),
        col("violations").alias("row_count"),
    )
    return _summarize_tables(load).unionByName(checks, allowMissingColumns=True)


def _summarize_tables(load: Load) -> DataFrame:
    amounts = union_all(
        load.warehouse.table(name).agg(
            lit(name).alias("name"), total(column).alias("amount_total")
        )
        for name, column in _AMOUNT_COLUMNS.items()
    )
    tables = load.report().filter(col("layer") != "quarantine")
    return tables.join(
        amounts, concat_ws(".", "layer", "table_name") == col("name"), "left"
    ).select(
        "layer",
        col("table_name").alias("object_name"),
        col("rows_written").alias("row_count"),
        "amount_total",
    )
