"""pacekeeper: incremental ingestion and calendar analytics of fitness activities on Spark.

The package is organised by layer:

* ``functions``  -- column expressions (rounding, calendar periods, cursor text, validation).
* ``sources``    -- readers for the activity tables, staged files, cursor log and streams.
* ``operators``  -- DataFrame-to-DataFrame transformations (validate, flatten, dedup,
                    anti-join loads, summaries, audits).
* ``plans``      -- end-to-end batch jobs that read tables and write sinks.
* ``streaming``  -- Structured Streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
