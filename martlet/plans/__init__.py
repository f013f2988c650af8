"""End-to-end jobs: mart builds over event shards, refreshes, and the reporting jobs."""
