"""Arrival-order processing for streams whose source can deliver rows out of order.

The streaming query only stages its micro-batches, of any bounded size, in a table partitioned by
the day of `received_at`. The job then processes the staged days in order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farpoint.operators.lookup import collect_or_raise
from farpoint.sources.stored import AppendTable, Journal
from farpoint.streaming import job
from farpoint.streaming.job import StreamJob

# Row limit per step. Days are never split, so a single large day may exceed it.
STEP_ROWS = 1_000_000_000

# Called with a step's rows (including `day`), the step ID and its days in ascending order.
StepHandler = Callable[[DataFrame, int, list[int]], None]


@dataclass(frozen=True)
class _OrderedJob(StreamJob):
    landing: DataStreamWriter
    work_off: Callable[[], None]

    def catch_up(self) -> DataFrame:
        """Stage all available data, then process the backlog and return the result."""
        self.landing.trigger(availableNow=True).start().awaitTermination()
        self.work_off()
        return self.result()


def create_ordered_job(
    rows: DataFrame,
    folder: str,
    handler: StepHandler,
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Create a job that passes ascending day ranges to `handler`. A restart may replay a step.

    `catch_up` orders the entire backlog, while `start` orders only within each micro-batch.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("day", job.period_number("received_at", job.DAY_MICROS))
    staging_table = AppendTable(
        spark, f"{folder}/landed", rows.schema.toDDL(), by=["day"]
    )
    journal = Journal(spark, f"{folder}/backlog")

    def load_progress() -> dict:
        """Load progress: batches before `done` are complete; [`done`, `planned`) are in flight."""
        return journal.latest() or {
            "done": 0,
            "planned": 0,
            "first_step": 0,
            "steps": [],
        }

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= load_progress()["done"]:
            staging_table.append(batch_df, batch_id)

    def process_backlog() -> None:
        end_batch_id = max(staging_table.versions(), default=-1) + 1
        while (state := load_progress())["done"] < end_batch_id:
            if state["planned"] == state["done"]:
                steps = list(
                    _split_backlog(
                        staging_table.read(range(state["done"], end_batch_id))
                    )
                )
                journal.append(
                    state := state | {"planned": end_batch_id, "steps": steps}
                )
            batch_ids = range(state["done"], state["planned"])
            backlog = staging_table.read(batch_ids)
            for step_id, days in enumerate(state["steps"], state["first_step"]):
                handler(
                    backlog.filter(F.col("day").between(days[0], days[-1])),
                    step_id,
                    days,
                )
            first_step = state["first_step"] + len(state["steps"])
            journal.append(
                state | {"done": batch_ids.stop, "first_step": first_step, "steps": []}
            )
            staging_table.release(batch_ids)

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        stage_batch(batch_df, batch_id)
        process_backlog()

    writer, staging_writer = (
        job.create_foreach_batch_writer(rows, folder, fn)
        for fn in (stage_and_process, stage_batch)
    )
    return _OrderedJob(writer, read_result, staging_writer, process_backlog)


def _split_backlog(backlog: DataFrame) -> Iterator[list[int]]:
    days, row_count = [], 0
    for partition in (
        collect_or_raise(backlog.groupBy("day").count(), "days")
        .sort_by("day")
        .to_pylist()
    ):
        if days and row_count + partition["count"] > STEP_ROWS:
            yield days
            days, row_count = [], 0
        days.append(partition["day"])
        row_count += partition["count"]
    if days:
        yield days
