"""eventide: keyed event-data operators for Spark DataFrames, batch and Structured Streaming.

Modules:

- ``operators``: word counting, keyed and running aggregates, row maps, time operators, the
  distance trigger, joins and sketches, all as functions from DataFrame to DataFrame.
- ``functions``: column expressions for the New York grid (geofence, cells, paths, distance,
  heading) and their SQL registration.
- ``sources``: table input and output, file streams, formatted lines, concurrent delivery.
- ``streaming``: stateful stream operators and helpers that run a stream to the end of its input.
- ``plans``: the ready-made jobs, each a function of a session and a table folder.
"""

__all__ = ["operators", "functions", "sources", "streaming", "plans"]
