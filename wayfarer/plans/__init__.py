"""Named jobs: each is job(spark, root) -> DataFrame over the tables under `root`."""
