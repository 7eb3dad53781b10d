"""Resumable end-to-end pipelines whose stages share only persisted data."""
