"""Link natural-history specimen records to the people who collected them.

The package turns four raw inputs -- specimen occurrences, collecting-trip
summaries, public attribution claims and person profiles -- into published
lookup tables: verified claims, attributed specimens and trips, person
profiles, reconciliation keys and dataset descriptions, plus the reports,
searches, exports and quality audits built on them.

Everything is expressed as Spark DataFrame operations so the same code runs
on a laptop and on a cluster:

* ``functions``  column expressions (id repair, name agreement, IRI handling,
  search normal form, registry JSON).
* ``sources``    readers and writers for the delimited raw files, the saved
  registry responses and the published tables.
* ``operators``  the linkage, attribution, key, dataset, report, search and
  quality operators, each a function from DataFrames to a DataFrame.
* ``plans``      whole jobs: the linkage graph, the restartable database
  build, and one entry point per job taking ``(spark, tables_dir)``.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
