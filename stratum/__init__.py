"""stratum: a PySpark toolkit that turns nested JSON from paged APIs and files
into a versioned three-layer warehouse (staging, detail, marts) and reports on it.

Generic DataFrame operators live in ``functions``, ``operators`` and ``sources``;
``warehouse`` composes them into the curriculum-analytics loads and reports;
``plans`` runs the loads in dependency order with committed table states;
``streaming`` keeps the same tables up to date from record streams.
"""

__version__ = "0.1.0"
