"""loglens: web-log, revision-dump and book-corpus analytics on Spark DataFrames.

The package is organised by role:

* ``loglens.sources``   -- reading the raw line tables and text files, writing text results.
* ``loglens.functions`` -- column expressions (log-line parsing, page titles, words, months).
* ``loglens.operators`` -- reusable DataFrame operators (parse, geolocate, rank, sessionize, graphs).
* ``loglens.plans``     -- the end-to-end jobs, each runnable on a folder of tables.
* ``loglens.streaming`` -- Structured Streaming versions of the log jobs.
"""

__version__ = "0.1.0"
