"""Driving iterative DataFrame jobs: materialise each round, cut lineage regularly.

Each round's state is cached and its convergence measure summed in the
same pass, so a round costs one job plus the step's shuffles.  Every few
rounds the state is written as a Parquet table in the session's checkpoint
folder and read back: the plan restarts from files, with size statistics
taken from the files (a checkpoint would carry over the estimated sizes of
the joins behind it, which multiply round after round), and a lost executor
only costs the rounds since the last write.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portcullis.session import work_dir

DELTA = "_delta"


def _delete(spark, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def materialize(df: DataFrame, name: str = "state") -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    out = spark.read.parquet(path)
    out._written_path = path
    return out


def release(df: DataFrame) -> None:
    """Remove the folder of a DataFrame made by ``materialize`` in this run."""
    path = getattr(df, "_written_path", None)
    if path:
        _delete(df.sparkSession, path)


@dataclass
class Outcome:
    state: DataFrame
    rounds: int
    converged: bool

    def settled(self) -> DataFrame:
        """The final state; an error if the rounds ran out before it was reached."""
        if not self.converged:
            raise RuntimeError(f"no stable result after {self.rounds} rounds; allow more with max_rounds")
        return self.state


def iterate(initial: DataFrame, step: Callable[[DataFrame], DataFrame], tolerance: float,
            max_rounds: int, checkpoint_every: int = 3) -> Outcome:
    """Apply ``step`` until the summed ``_delta`` column it adds is at most ``tolerance``.

    ``step`` receives the state without ``_delta`` and returns the new
    state with a ``_delta`` column measuring its change from the old one.
    """
    state = materialize(initial)
    written = [state]
    cached = None
    for round_no in range(1, max_rounds + 1):
        new = step(state.drop(DELTA) if DELTA in state.columns else state)
        if round_no % checkpoint_every == 0:
            new = materialize(new)
            written.append(new)
        else:
            new = new.cache()
        change = new.agg(F.sum(DELTA)).first()[0] or 0.0
        if cached is not None:
            cached.unpersist()
        cached = new if new.storageLevel.useMemory else None
        while len(written) > 2:
            release(written.pop(0))
        state = new
        if change <= tolerance:
            return Outcome(state.drop(DELTA), round_no, True)
    return Outcome(state.drop(DELTA), max_rounds, False)
