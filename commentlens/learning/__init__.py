"""Spark ML models that are trained on saved labels and are cheap enough to run on every comment."""
