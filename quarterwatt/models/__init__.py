"""Gradient-boosted price models, with prediction intervals, tuning and persistence."""
