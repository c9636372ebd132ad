"""End-to-end warehouse pipelines: raw feeds to bronze, silver Data Vault and gold star schema.

Each step reads only persisted tables and publishes its output atomically, so a failed batch can be
rerun with the same batch ID and resumes at the failed step. Each flow writes its layers to a
directory named after the flow, isolated from the tables of other jobs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.text import code_word
from terrace.jobs.gold.dimensions import (
    SCHOOL_ATTRIBUTES,
    STUDENT_ATTRIBUTES,
    stage_dimension,
)
from terrace.jobs.gold.facts import ENROLLMENT_MEASURES, publish_star_schema
from terrace.jobs.inputs import FEED_KEYS, InputTables
from terrace.jobs.silver.loads import stage_enrollment_link, stage_hub, stage_satellite
from terrace.jobs.silver.model import HUB_SCHOOL, HUB_STUDENT
from terrace.operators import checks
from terrace.operators.joins import balanced_join
from terrace.operators.latest import get_latest_per_key
from terrace.operators.vault import Satellite
from terrace.plans.flow import Flow, Step, run_flow
from terrace.plans.runlog import PIPELINE_START, RUN_KEY, STEP_END, STEP_START, is_event
from terrace.session import run_concurrently
from terrace.sources.lake import Lake

STEP_RETRIES = 3

ENTITIES = ("student", "school", "enrollment")

HUBS = {"student": HUB_STUDENT, "school": HUB_SCHOOL}

# Changes can arrive late and out of order, and gold needs each record's true latest state.
SATELLITES = {
    "student": Satellite(["student_id"], STUDENT_ATTRIBUTES, newest_wins=True),
    "school": Satellite(["school_id"], SCHOOL_ATTRIBUTES, newest_wins=True),
    "enrollment": Satellite(
        ["enrollment_key"],
        ["student_id", "school_id", *ENROLLMENT_MEASURES],
        newest_wins=True,
    ),
}


class _BaseWarehouse:
    """Steps shared by both flows. `tables` is the lake area scoped to the flow."""

    name: str

    def __init__(
        self, inputs: InputTables, lake: Lake, max_retries: int = STEP_RETRIES
    ):
        self.inputs = inputs
        self.tables = lake.area(self.name)
        self.max_retries = max_retries

    def _steps(
        self, template: str, func: Callable[[str], int], *entities: str
    ) -> list[Step]:
        return [
            self._step(template.format(entity), partial(func, entity))
            for entity in entities
        ]

    def _step(self, name: str, func: Callable[[], int]) -> Step:
        return Step(name, func, self.max_retries)

    def _load_hub(self, entity: str) -> int:
        table = self.tables.table(f"silver/hub_{entity}")
        sources = {f"source_{entity}s": self.tables.read(f"bronze/{entity}s")}
        return stage_hub(table, HUBS[entity], **sources).publish()

    def _load_link(self) -> int:
        table_names = ("bronze/enrollments", "silver/hub_student", "silver/hub_school")
        link, rejects = stage_enrollment_link(
            self.tables, *map(self.tables.read, table_names)
        )
        self.tables.publish(link, rejects)
        return link.row_count

    def _hub_keys(self, entity: str) -> DataFrame:
        return self.tables.read(f"silver/hub_{entity}").select(HUBS[entity].key)


class Warehouse(_BaseWarehouse):
    """Full warehouse load. Independent steps are grouped and run concurrently."""

    name = "warehouse"

    def flow(self) -> Flow:
        hub_steps = self._steps("hub_{}", self._load_hub, *HUBS)
        link_step = self._step("link_enrollment", self._load_link)
        groups = [
            self._steps("{}s", self._land_cleaned, *ENTITIES),
            hub_steps + self._steps("sat_{}", self._load_satellite, *ENTITIES),
            [link_step, self._step("star", self._build_star)],
        ]
        return Flow(self.name, groups)

    def _land_cleaned(self, entity: str) -> int:
        feed = f"source_{entity}s"
        input_metrics = Observation()
        df = self.inputs[feed].observe(input_metrics, F.expr("count(1) AS rows"))
        df = df.filter(F.isnotnull(FEED_KEYS[feed]))
        if entity == "enrollment":
            df = df.withColumn("enrollment_status", code_word("enrollment_status"))
        bronze, rejects = run_concurrently(
            self.tables.spark,
            partial(self.tables.table(f"bronze/{entity}s").stage, df),
            partial(
                self.tables.table(f"rejects/{entity}s").stage, self.inputs.keyless(feed)
            ),
        )
        row_count_check = checks.row_count(
            "==", input_metrics.get["rows"] - rejects.row_count
        )
        self.tables.publish(bronze.checked([row_count_check]), rejects)
        return bronze.row_count

    def _load_satellite(self, entity: str) -> int:
        table = self.tables.table(f"silver/sat_{entity}")
        changes = self.tables.read(f"bronze/{entity}s")
        return stage_satellite(table, SATELLITES[entity], changes).publish()

    def _build_star(self) -> int:
        students, schools = (
            self._hub_keys(entity).join(self._latest_state(entity), hub.key, "left")
            for entity, hub in HUBS.items()
        )
        enrollments = self._latest_state("enrollment")
        return publish_star_schema(
            self.tables, students, schools, enrollments, keep_ids=True
        )

    def _latest_state(self, entity: str) -> DataFrame:
        satellite = SATELLITES[entity]
        df = self.tables.read(f"silver/sat_{entity}")
        return get_latest_per_key(
            df, satellite.keys, ["load_date"], satellite.attributes
        )


class KeyWarehouse(_BaseWarehouse):
    """Warehouse load of keys and relationships only. Steps run sequentially for small clusters."""

    name = "warehouse_keys"

    def flow(self) -> Flow:
        steps = [
            *self._steps("{}s", self._land_whole, *ENTITIES),
            *self._steps("hub_{}", self._load_hub, *HUBS),
            self._step("link_enrollment", self._load_link),
            *self._steps("dim_{}", self._build_dimension, *HUBS),
        ]
        return Flow(self.name, [[step] for step in steps])

    def _land_whole(self, entity: str) -> int:
        return self.tables.table(f"bronze/{entity}s").replace(
            self.inputs[f"source_{entity}s"]
        )

    def _build_dimension(self, entity: str) -> int:
        table = self.tables.table(f"gold/dim_{entity}")
        hub_keys = self._hub_keys(entity)
        return stage_dimension(
            table, hub_keys, HUBS[entity].key, keep_ids=True
        ).publish()


def build_enrollment_report(lake: Lake) -> DataFrame:
    """Count enrollments and distinct students per school and status.

    Rows with an unknown student or school are excluded. The fact table is aggregated before the
    dimension join, so large schools do not skew the join.
    """
    counts = (
        lake.read("gold/fact_enrollment")
        .filter("dim_student_id IS NOT NULL AND dim_school_id IS NOT NULL")
        .groupBy("dim_school_id", "enrollment_status")
        .agg(
            F.count("*").alias("enrollments"),
            F.count_distinct("dim_student_id").alias("students"),
        )
    )
    return balanced_join(counts, lake.read("gold/dim_school"), "dim_school_id").select(
        "school_id", "enrollment_status", "school_name", "enrollments", "students"
    )


def medallion_full_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load the bronze, silver and gold layers, and report enrollments per school and status.

    Each step is validated, retried on failure and logged. A step that exhausts its retries raises
    `FlowFailed`; rerun the job with the same lake and batch ID to skip completed steps.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(InputTables(spark, data_dir), lake)
    run_flow(warehouse.flow(), lake, batch_id)
    return build_enrollment_report(warehouse.tables)


def load_warehouse_keys(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Run or resume the keys-only flow, and return the batch's per-step metrics from the run log.

    For each step, the result contains `attempts` (total across all runs), `finished_in_run` (the
    1-based number of the run that completed it) and `row_count` (rows written).
    """
    lake = Lake(spark, lake_dir)
    run = run_flow(
        KeyWarehouse(InputTables(spark, data_dir), lake).flow(), lake, batch_id
    )
    event_window = Window.partitionBy(*RUN_KEY).orderBy("logged_at")
    return (
        run.log.events()
        .withColumn(
            "run", F.count_if(is_event(PIPELINE_START)).over(event_window).cast("int")
        )
        .filter("step_name IS NOT NULL")
        .groupBy("step_name")
        .agg(
            F.count_if(is_event(STEP_START)).alias("attempts"),
            F.min(F.when(is_event(STEP_END), F.col("run"))).alias("finished_in_run"),
            F.max("row_count").alias("row_count"),
        )
    )
