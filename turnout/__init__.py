"""turnout: Spark jobs for event-RSVP feed analytics.

The package archives raw feed messages, normalises nested RSVP records into
relational tables, ranks members, groups and topics, keeps live sliding-window
metrics with Structured Streaming, and clusters group tag lists and event text
with distributed Spark jobs.

Subpackages:

* ``sources``   - readers and writers for the archive, the message logs,
                  Parquet snapshots, stored state tables and metric topics.
* ``functions`` - column expressions shared by the operators (JSON decoding,
                  response flags, ordering helpers).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``streaming`` - streaming jobs: landing, live metrics, windowed counts.
* ``plans``     - end-to-end jobs that take a session and a data folder.
"""

__version__ = "0.1.0"
