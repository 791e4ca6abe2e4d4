"""End-to-end jobs: daily ingest, cleaning, model build and backfills."""
