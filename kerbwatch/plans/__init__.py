"""Batch jobs: each reads its inputs, runs operators and publishes to a workspace."""
