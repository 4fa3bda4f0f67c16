"""tessera: product analytics and experiment analysis as Spark jobs.

The package turns marketplace, trading-app and property-listing analyses into
lazy ``DataFrame -> DataFrame`` operators (``tessera.operators``), column
expressions (``tessera.functions``), table readers with declared schemas
(``tessera.sources``), end-to-end jobs over a folder of tables
(``tessera.plans``) and Structured Streaming jobs (``tessera.streaming``).
"""

__version__ = "0.1.0"
