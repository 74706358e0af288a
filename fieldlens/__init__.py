"""fieldlens: player-tracking analytics on Spark.

Loads game, play, roster, frame-by-frame tracking and play-by-play tables,
derives per-player kinematics and stage snapshots, measures distances,
targets, relative coordinates and receiver formation geometry, summarises
the features and trains pass-completion models, all as DataFrame and MLlib
jobs.

Layout:

* ``sources``   - declared schemas, CSV reading, catalog tables, partitioned storage
* ``functions`` - column expressions (clock parsing, angles, rounding, roles)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - end-to-end jobs taking ``(spark, base_dir)``
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
