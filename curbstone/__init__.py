"""curbstone: device-status analytics on Spark, with parking meters as the first use.

The library turns a database change log of meters into a meter table, enriches
every status report with the meter row in force when the report arrived, keeps
per-street counters of available, occupied and out-of-order meters, keeps the
latest raw status of every meter, and answers lookups by meter id or street.
Everything is available as batch DataFrame functions and as Structured
Streaming queries.

Sub-packages:

* ``sources``   - reading the two logs and the request log; keyed stores.
* ``functions`` - column expressions (payload parsing, street names, JSON).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs over a folder of tables.
* ``streaming`` - the continuous forms of the jobs.
"""

__version__ = "0.1.0"
