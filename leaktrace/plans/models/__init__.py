"""Scoring, clustering and forecasting models trained on the feeds and analyst verdicts."""
