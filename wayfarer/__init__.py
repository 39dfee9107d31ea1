"""wayfarer: a Spark-native travel-arrivals warehouse.

Turns raw arrival records, city temperature readings, city demographics and the
arrival code dictionary into a checked star schema, and answers questions about
destinations, travellers, visas, climate and population on it.

Layout:
  sources/    readers and writers (Parquet tables, CSV, JSON lines, SAS, JDBC)
  functions/  column expressions (surrogate keys, SAS dates, whole-number parsing)
  operators/  DataFrame -> DataFrame building blocks (staging, star tables, checks,
              dictionary decoding, joins, analytics)
  plans/      named jobs of the form job(spark, root) -> DataFrame
  streaming/  Structured Streaming loaders over the landing area
"""

__version__ = "0.1.0"
