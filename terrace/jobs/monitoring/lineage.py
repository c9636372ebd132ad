"""Step dependency analysis: lineage, failure impact and restart planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.jobs.inputs import InputTables
from terrace.operators.graph import distances_from, find_cycle_nodes, shortest_paths
from terrace.operators.joins import balanced_join
from terrace.plans.runlog import RUN_KEY, STEP_END, STEP_FAIL, STEP_KEY, is_event
from terrace.sources.workspace import materialize

STAGES = ("bronze", "silver", "gold")

_FLOW_KEY = ("pipeline_name",)
_DEFINITION_KEY = ("pipeline_name", "step_name")
_UPSTREAM_KEY = ("pipeline_name", "upstream_step")


def get_defined_steps(flow_steps: DataFrame) -> DataFrame:
    return flow_steps.select(*_DEFINITION_KEY).distinct()


def get_direct_dependencies(flow_steps: DataFrame) -> DataFrame:
    """Return the distinct (step, `upstream_step`) edges across all definitions of each step."""
    edges = flow_steps.select(
        *_DEFINITION_KEY, F.explode("depends_on").alias("upstream_step")
    )
    return edges.dropna().distinct()


def get_transitive_dependencies(flow_steps: DataFrame) -> DataFrame:
    """Return every `upstream_step` of each step at any depth, with the shortest `distance`."""
    return shortest_paths(
        get_direct_dependencies(flow_steps), _FLOW_KEY, "step_name", "upstream_step"
    )


def step_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the step dependencies.

    A step listed as its own upstream is part of a cycle. `is_defined` is false for an upstream
    step that the flow references but does not define.
    """
    flow_steps = InputTables(spark, data_dir)["flow_steps"]
    defined = (
        get_defined_steps(flow_steps)
        .toDF(*_UPSTREAM_KEY)
        .withColumn("is_defined", F.lit(True))
    )
    return (
        balanced_join(
            get_transitive_dependencies(flow_steps), defined, _UPSTREAM_KEY, "left"
        )
        .fillna(False, "is_defined")
        .select(*_DEFINITION_KEY, "upstream_step", "distance", "is_defined")
    )


def flow_definition_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """List errors in the flow definitions so that they can be fixed before the nightly run.

    A step can be 'defined_twice' or 'on_cycle'. Its dependency on `upstream_step` can be
    'undefined', or point to a 'later_stage' than the step's own.
    """
    flow_steps = InputTables(spark, data_dir)["flow_steps"]
    stage = F.nullif(
        F.array_position(F.lit(list(STAGES)), F.col("stage_name")), F.lit(0)
    )
    steps = flow_steps.groupBy(*_DEFINITION_KEY).agg(
        F.count("*").alias("definitions"), F.min(stage).alias("stage")
    )
    upstreams = steps.toDF(*_UPSTREAM_KEY, "upstream_definitions", "upstream_stage")
    dependencies = balanced_join(
        get_direct_dependencies(flow_steps), steps, _DEFINITION_KEY
    )
    dependencies = balanced_join(dependencies, upstreams, _UPSTREAM_KEY, "left")
    dependency_checks = dependencies.selectExpr(
        *_DEFINITION_KEY,
        "CASE WHEN upstream_definitions IS NULL THEN 'undefined'"
        " WHEN upstream_stage > stage THEN 'later_stage' END AS mistake",
        "upstream_step",
    )
    duplicates = steps.filter("definitions > 1")
    cyclic = find_cycle_nodes(
        get_direct_dependencies(flow_steps), _FLOW_KEY, "step_name", "upstream_step"
    )
    return (
        dependency_checks.filter("mistake IS NOT NULL")
        .union(duplicates.selectExpr(*_DEFINITION_KEY, "'defined_twice'", "NULL"))
        .union(cyclic.selectExpr(*_DEFINITION_KEY, "'on_cycle'", "NULL"))
    )


def run_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the steps downstream of a step that failed and never succeeded in the same run.

    Steps flagged `ran_anyway` completed on stale input, so their output may be incorrect.
    """
    inputs = InputTables(spark, data_dir)
    states = _compute_step_states(
        inputs["run_log"].filter(is_event(STEP_END, STEP_FAIL))
    )
    failed = states.filter("NOT done").selectExpr(
        *RUN_KEY, "step_name AS upstream_step"
    )
    dependencies = get_direct_dependencies(inputs["flow_steps"])
    paths = distances_from(
        failed, dependencies, _FLOW_KEY, "upstream_step", "step_name"
    )
    affected = (
        balanced_join(failed, paths, _UPSTREAM_KEY)
        .groupBy(*STEP_KEY)
        .agg(
            F.count("*").alias("broken_upstreams"), F.min("distance").alias("distance")
        )
    )
    return affected.join(states, list(STEP_KEY), "left").selectExpr(
        *affected.columns, "done IS TRUE AS ran_anyway"
    )


def run_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's pending steps and flag those whose dependencies have all completed."""
    inputs = InputTables(spark, data_dir)
    states = _compute_step_states(inputs["run_log"])
    flow_steps = inputs["flow_steps"]
    runs = states.select(*RUN_KEY).distinct()
    pending = (
        balanced_join(runs, get_defined_steps(flow_steps), "pipeline_name")
        .join(states, list(STEP_KEY), "left")
        .filter("done IS NOT TRUE")
        .select(*STEP_KEY, F.zeroifnull("failures").alias("failures"))
    )
    dependencies = balanced_join(
        pending, get_direct_dependencies(flow_steps), _DEFINITION_KEY, "left"
    )
    finished = states.filter("done").selectExpr(
        *RUN_KEY, "step_name AS upstream_step", "done"
    )
    return (
        balanced_join(dependencies, finished, [*RUN_KEY, "upstream_step"], "left")
        .groupBy(*STEP_KEY, "failures")
        .agg(
            F.expr(
                "count_if(upstream_step IS NOT NULL AND done IS NULL) AS waiting_for"
            )
        )
        .withColumn("ready", F.col("waiting_for") == 0)
    )


def _compute_step_states(events: DataFrame) -> DataFrame:
    """Materialize the `done` flag and distinct `failures` count for each run and logged step."""
    failure_event = F.when(is_event(STEP_FAIL), F.struct(*events.columns))
    return materialize(
        events.dropna(subset=RUN_KEY)
        .groupBy(*STEP_KEY)
        .agg(
            (F.count_if(is_event(STEP_END)) > 0).alias("done"),
            F.count_distinct(failure_event).alias("failures"),
        )
    )
