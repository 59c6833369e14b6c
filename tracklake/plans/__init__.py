"""Logical plans of the music catalog: ingest, dashboard, explore, notebooks."""
