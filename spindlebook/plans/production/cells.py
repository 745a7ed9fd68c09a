"""Machine cells: connected components of machines linked by shared lots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.operators.components import connected_components
from spindlebook.operators.joins import lookup_join
from spindlebook.plans.report.cycles import map_totals_to_enterprises, get_dated_cycles
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize


def find_machine_cells(tables: Tables) -> DataFrame:
    """Return each machine's cell, identified by the cell's minimum `mkey`, with the cell's machine and lot counts.

    Each machine is linked only to the hub (minimum `mkey`) of each of its lots. This yields the same components
    as linking all pairs, with only one edge per machine and lot.
    """
    machine_lots = materialize(
        map_totals_to_enterprises(
            get_dated_cycles(tables).select("ent_code", "mkey", "lot").distinct(),
            tables,
        )
    )
    hubs = machine_lots.groupBy("ent_id", "lot").agg(F.min("mkey").alias("hub"))
    edges = lookup_join(machine_lots, hubs, ["ent_id", "lot"], "left")
    components = connected_components(
        edges, ["ent_id"], "mkey", "hub"
    ).withColumnRenamed("node", "mkey")
    # Every lot has exactly one hub, so counting lots at their hubs avoids double counting.
    machines = (
        edges.groupBy("ent_id", "mkey")
        .agg(F.count_if(F.col("mkey") == F.col("hub")).alias("own_lots"))
        .join(components, ["ent_id", "mkey"], "left")
        .withColumn("cell_id", F.coalesce("root", "mkey"))
    )
    cell_key = ["ent_id", "cell_id"]
    cells = machines.groupBy(*cell_key).agg(
        F.count("*").alias("cell_size"), F.sum("own_lots").alias("cell_lots")
    )
    return lookup_join(machines, cells, cell_key).select(
        "ent_id", "mkey", "cell_id", "cell_size", "cell_lots"
    )


def machine_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines that share lots, directly or transitively."""
    return find_machine_cells(Tables.read(spark, data_dir))
