"""vodflow: Spark jobs that turn video playback events into canonical viewing actions.

The package is organised the way the data flows:

* ``sources``    - readers for message topics, catalog exports, databases and text files
* ``functions``  - column expressions (content keys, timestamp layouts, JSON packing)
* ``operators``  - DataFrame -> DataFrame transforms that work on batch and stream input
* ``plans``      - the jobs and reports, each a function of (spark, data folder)
* ``streaming``  - helpers that run a transform as a checkpointed Structured Streaming query
"""

__version__ = "0.1.0"
