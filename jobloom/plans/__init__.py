"""Batch pipelines that build, publish and maintain the stored tables."""
