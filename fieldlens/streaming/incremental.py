"""Streaming jobs that keep game-partitioned result tables current as rows arrive.

All jobs are Structured Streaming queries with a durable checkpoint, so a
stopped job resumes where it left off.  Results that depend on neighbouring
rows (accelerations need the previous frame; stage snapshots are minima over
a player's tagged rows) are kept correct for late and out-of-order rows by
recomputing, per micro-batch, only the games the batch touched:

1. the batch's rows are stored under a folder named by the batch id and
   split by game (a replayed batch overwrites its own folder, so nothing is
   stored twice);
2. every stored row of the touched games is read back, pruned to their game
   folders by a partition filter on the batch's game ids;
3. the result for those games replaces their partitions of the output table
   (dynamic partition overwrite), leaving every other game untouched.

Work per batch is proportional to the games it touches, not to the whole
history.  Play-level merges (``pass_plays_stream``) need no history: each
batch is collapsed by key and folded into the stored maxima of its games.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldlens.operators import plays as P
from fieldlens.operators import trajectory as TR
from fieldlens.session import materialize
from fieldlens.sources import catalog as K
from fieldlens.sources import schemas as S

GAME = "game_id"
#: Tracking files of one batch.  They are read side by side, and a game whose rows are spread over them is recomputed once.
BATCH_FILES = 16


def _write_games(spark: SparkSession, result: DataFrame, table: str) -> None:
    if spark.catalog.tableExists(table):
        K.replace_partitions(spark, table, result, GAME)
    else:
        K.write_partitioned(result, table, GAME)


def recompute_touched_games(compute: Callable[[DataFrame], DataFrame],
                            history: str, table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: store the batch, recompute its games from history, replace them.

    History is stored as ``batch_id=<n>/game_id=<g>`` folders, so reading the
    touched games back prunes to their folders.  The touched game ids are one
    small list per batch (at most the number of games), used as a partition filter.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.write.mode("overwrite").partitionBy(GAME)
         .parquet(f"{history}/batch_id={batch_id}"))
        touched = [r[0] for r in batch.select(GAME).distinct().collect()]
        if not touched:
            return
        schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
        rows = (spark.read.schema(schema).parquet(history)
                .where(F.col(GAME).isin(touched)).drop("batch_id"))
        _write_games(spark, compute(rows), table)

    return run


def tracking_stream(spark: SparkSession, source: str, max_files: int = BATCH_FILES,
                    fmt: str = "parquet") -> DataFrame:
    """Tracking files under ``source`` as a stream, read with the declared schema."""
    return (spark.readStream.schema(S.struct_type(S.TRACKING)).format(fmt)
            .option("maxFilesPerTrigger", max_files).load(source))


def run_until_caught_up(stream: DataFrame, checkpoint: str, batch_fn) -> StreamingQuery:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def kinematics_stream(spark: SparkSession, source: str, table: str, work: str) -> StreamingQuery:
    """Keep ``table`` equal to the player kinematics of every tracking row seen so far."""
    fn = recompute_touched_games(TR.player_kinematics, f"{work}/history", table)
    return run_until_caught_up(tracking_stream(spark, source), f"{work}/checkpoint", fn)


def snapshots_of(tracking: DataFrame) -> DataFrame:
    return TR.tracking_snapshots(tracking)


def snapshot_stream(spark: SparkSession, source: str, table: str, work: str) -> StreamingQuery:
    """Keep ``table`` equal to the stage snapshots of every tracking row seen so far."""
    fn = recompute_touched_games(snapshots_of, f"{work}/history", table)
    return run_until_caught_up(tracking_stream(spark, source), f"{work}/checkpoint", fn)


def merge_pass_plays(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function folding a batch of play rows into the stored per-play maxima.

    Taking maxima is associative and idempotent, so replaying a batch, or
    rows already seen, leaves the table unchanged.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = P.pass_plays(batch)
        if spark.catalog.tableExists(table):
            touched = [r[0] for r in fresh.select(GAME).distinct().collect()]
            stored = spark.table(table).where(F.col(GAME).isin(touched))
            both = stored.select(*fresh.columns).unionByName(fresh)
            aggs = [F.max(c).alias(c) for c in fresh.columns if c not in ("game_id", "play_id")]
            # the stored rows are read by the same write, so the merge is stored first
            merged = materialize(both.groupBy("game_id", "play_id").agg(*aggs).select(*fresh.columns))
        else:
            merged = fresh
        _write_games(spark, merged, table)

    return run


def pass_plays_stream(spark: SparkSession, source: str, table: str, work: str,
                      max_files: int = 1) -> StreamingQuery:
    """Keep ``table`` equal to the downfield pass plays of every play row seen so far."""
    stream = (spark.readStream.schema(S.struct_type(S.PLAYS)).format("parquet")
              .option("maxFilesPerTrigger", max_files).load(source))
    return run_until_caught_up(stream, f"{work}/checkpoint", merge_pass_plays(table))


def landing_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                   fmt: str = "parquet", spec=S.TRACKING) -> StreamingQuery:
    """Append every file that has landed under ``landing`` to ``table``, each exactly once.

    Files are read with the declared schema.  The checkpoint records which
    files were committed, so a restart neither rereads nor skips a file.
    """
    stream = spark.readStream.schema(S.struct_type(spec)).format(fmt).load(landing)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).toTable(table))
    query.awaitTermination()
    return query
